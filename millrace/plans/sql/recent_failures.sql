-- Every FAIL inspection with its document's filename, newest first.
SELECT i.inspection_id, i.inspection_date, i.site, i.supplier, i.part_number, i.result,
       d.filename AS document_filename
FROM inspection_facts i LEFT JOIN doc_registry d ON d.id = i.document_id
WHERE i.result = 'FAIL'
ORDER BY i.inspection_date DESC, i.inspection_id
