-- The 100 newest runs with their document's filename.
WITH top AS (SELECT * FROM run_log ORDER BY started_at DESC, run_id DESC LIMIT 100)
SELECT t.run_id, t.document_id, d.filename, t.stage, t.status, t.error_message, t.rows_attempted,
       t.rows_succeeded, t.rows_failed, t.started_at, t.finished_at
FROM top t LEFT JOIN doc_registry d ON d.id = t.document_id
ORDER BY t.started_at DESC, t.run_id DESC
