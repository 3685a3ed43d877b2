-- Every NCR with its linked inspection and the document of each, flattened.
SELECT n.ncr_id, n.description AS ncr_description, n.severity, n.status, n.opened_at, n.reviewed_at,
       n.closed_at,
       CAST(date_sub('day', n.opened_at, coalesce(n.closed_at, TIMESTAMP '2025-01-01 00:00:00')) AS BIGINT) AS days_open,
       i.inspection_id, i.site AS inspection_site, i.inspection_date, i.result, i.measurement_value,
       i.measurement_unit, i.spec_min, i.spec_max,
       nd.id AS ncr_document_id, nd.filename AS ncr_document_filename, nd.file_path AS ncr_document_path,
       nd.source AS ncr_document_source, nd.received_at AS ncr_document_received,
       idoc.id AS inspection_document_id, idoc.filename AS inspection_document_filename,
       idoc.file_path AS inspection_document_path, idoc.source AS inspection_document_source,
       idoc.received_at AS inspection_document_received
FROM ncr_facts n
LEFT JOIN inspection_facts i ON i.inspection_id = n.linked_inspection_id
LEFT JOIN doc_registry nd ON nd.id = n.document_id
LEFT JOIN doc_registry idoc ON idoc.id = i.document_id
