-- Open NCRs aged over 30 whole days at 2025-01-01, oldest and most severe first.
WITH aged AS (
  SELECT *, CAST(date_sub('day', opened_at, coalesce(closed_at, TIMESTAMP '2025-01-01 00:00:00')) AS BIGINT) AS days_open
  FROM ncr_facts WHERE status IN ('OPEN', 'IN_REVIEW'))
SELECT a.ncr_id, a.site, a.supplier, a.part_number, a.part_description, a.severity, a.status,
       a.description, a.opened_at, a.days_open, d.filename AS document_filename
FROM aged a LEFT JOIN doc_registry d ON d.id = a.document_id
WHERE a.days_open > 30
ORDER BY a.days_open DESC, list_position(['LOW','MEDIUM','HIGH','CRITICAL'], a.severity) DESC, a.ncr_id
