WITH ids AS (
  SELECT id FROM doc_registry UNION SELECT document_id FROM inspection_facts
  UNION SELECT document_id FROM ncr_facts UNION SELECT document_id FROM maintenance_facts
), counted AS (
  SELECT id,
    (SELECT any_value(filename) FROM doc_registry d WHERE d.id = ids.id) AS filename,
    (SELECT count(*) FROM doc_registry d WHERE d.id = ids.id) > 0 AS registered,
    (SELECT count(*) FROM inspection_facts f WHERE f.document_id IS NOT DISTINCT FROM ids.id) AS i,
    (SELECT count(*) FROM ncr_facts f WHERE f.document_id IS NOT DISTINCT FROM ids.id) AS n,
    (SELECT count(*) FROM maintenance_facts f WHERE f.document_id IS NOT DISTINCT FROM ids.id) AS m,
    (SELECT max(rows_succeeded) FROM run_log r WHERE r.document_id = ids.id AND stage = 'PERSIST') AS p
  FROM ids
)
SELECT id, filename, i, n, m, p,
  CASE WHEN id IS NULL THEN 'no_document' WHEN NOT registered THEN 'unregistered'
    WHEN i + n + m > coalesce(p, 0) THEN 'unaccounted' ELSE 'ok' END
FROM counted
