-- The ten newest runs of any status, with ISO text times.
WITH top AS (SELECT * FROM run_log ORDER BY started_at DESC, run_id DESC LIMIT 10)
SELECT t.run_id, t.document_id, d.filename, t.stage, t.status, t.error_message AS error,
       t.rows_attempted, t.rows_succeeded, t.rows_failed,
       strftime(t.started_at, '%Y-%m-%dT%H:%M:%S') ||
         CASE WHEN microsecond(t.started_at) % 1000000 <> 0 THEN '.' || lpad(CAST(microsecond(t.started_at) % 1000000 AS VARCHAR), 6, '0') ELSE '' END AS started_at,
       strftime(t.finished_at, '%Y-%m-%dT%H:%M:%S') ||
         CASE WHEN microsecond(t.finished_at) % 1000000 <> 0 THEN '.' || lpad(CAST(microsecond(t.finished_at) % 1000000 AS VARCHAR), 6, '0') ELSE '' END AS finished_at
FROM top t LEFT JOIN doc_registry d ON d.id = t.document_id
ORDER BY t.started_at DESC, t.run_id DESC
