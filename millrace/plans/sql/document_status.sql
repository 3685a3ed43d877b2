-- Each document with its distinct sorted stage:status pairs, newest first.
WITH p AS (
  SELECT document_id, string_agg(DISTINCT stage || ':' || status, ', ' ORDER BY stage || ':' || status) AS processing_status
  FROM run_log WHERE document_id IS NOT NULL GROUP BY document_id)
SELECT d.id, d.filename, d.source, d.received_at, p.processing_status
FROM doc_registry d LEFT JOIN p ON p.document_id = d.id
ORDER BY d.received_at DESC, d.id
