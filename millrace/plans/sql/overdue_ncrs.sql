-- Overdue open NCRs with every NCR column, age, linked inspection and filename.
WITH aged AS (
  SELECT *, CAST(date_sub('day', opened_at, coalesce(closed_at, TIMESTAMP '2025-01-01 00:00:00')) AS BIGINT) AS days_open
  FROM ncr_facts WHERE status IN ('OPEN', 'IN_REVIEW'))
SELECT a.ncr_id, a.document_id, a.linked_inspection_id, a.site, a.supplier, a.part_number,
       a.part_description, a.severity, a.status, a.description, a.root_cause, a.corrective_action,
       a.opened_at, a.reviewed_at, a.closed_at, a.created_at, a.updated_at, a.days_open,
       i.inspection_id, i.inspection_date, d.filename AS document_filename
FROM aged a
LEFT JOIN inspection_facts i ON i.inspection_id = a.linked_inspection_id
LEFT JOIN doc_registry d ON d.id = a.document_id
WHERE a.days_open > 30
