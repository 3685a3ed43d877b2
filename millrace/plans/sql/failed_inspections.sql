-- FAIL inspections with their document's filename, newest first.
SELECT i.inspection_id, i.site, i.production_line, i.supplier, i.part_number, i.part_description,
       i.inspection_date, i.result, i.measurement_value, i.measurement_unit, i.spec_min, i.spec_max,
       i.notes, d.filename AS document_filename
FROM inspection_facts i LEFT JOIN doc_registry d ON d.id = i.document_id
WHERE i.result = 'FAIL'
ORDER BY i.inspection_date DESC, i.inspection_id
