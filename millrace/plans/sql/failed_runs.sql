-- The 100 newest FAILED or PARTIAL runs with filename and duration in seconds.
WITH top AS (SELECT * FROM run_log WHERE status IN ('FAILED', 'PARTIAL')
             ORDER BY started_at DESC, run_id DESC LIMIT 100)
SELECT t.run_id, t.document_id, d.filename, t.stage, t.status, t.error_message, t.rows_attempted,
       t.rows_succeeded, t.rows_failed, t.started_at, t.finished_at,
       (epoch_us(t.finished_at) - epoch_us(t.started_at)) / 1e6 AS duration_seconds
FROM top t LEFT JOIN doc_registry d ON d.id = t.document_id
ORDER BY t.started_at DESC, t.run_id DESC
