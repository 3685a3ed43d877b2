SELECT i.inspection_id, i.site, i.supplier, i.inspection_date, count(n.ncr_id),
  count(n.ncr_id) FILTER (n.status IN ('OPEN', 'IN_REVIEW')), min(n.opened_at)
FROM inspection_facts i LEFT JOIN ncr_facts n ON n.linked_inspection_id = i.inspection_id
WHERE i.result = 'FAIL' GROUP BY ALL
