-- Every closed NCR paired with each later failure of its part.
WITH pairs AS (
  SELECT n.ncr_id, n.closed_at::DATE AS closed, i.inspection_id, i.inspection_date
  FROM ncr_facts n LEFT JOIN inspection_facts i
    ON i.result = 'FAIL' AND i.supplier = n.supplier AND i.part_number = n.part_number
    AND i.inspection_date > n.closed_at::DATE AND i.inspection_id IS DISTINCT FROM n.linked_inspection_id
  WHERE n.status = 'CLOSED' AND n.closed_at IS NOT NULL AND n.supplier IS NOT NULL AND n.part_number IS NOT NULL
)
SELECT ncr_id, inspection_id, inspection_date, inspection_date - closed, count(inspection_id) OVER (PARTITION BY ncr_id)
FROM pairs QUALIFY row_number() OVER (PARTITION BY ncr_id ORDER BY inspection_date, inspection_id) = 1
