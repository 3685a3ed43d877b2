-- Type of every extracted text: name prefix first, then marker phrases, ignoring case.
SELECT file_path,
       CASE WHEN starts_with(lower(filename), 'ncr') THEN 'ncr'
            WHEN starts_with(lower(filename), 'ins') THEN 'inspection'
            WHEN starts_with(lower(filename), 'mnt') THEN 'maintenance'
            WHEN contains(upper(text), 'NON-CONFORMANCE') OR contains(upper(substring(text, 1, 500)), 'NCR') THEN 'ncr'
            WHEN contains(upper(text), 'INSPECTION CERTIFICATE') THEN 'inspection'
            WHEN contains(upper(text), 'WORK ORDER') THEN 'maintenance' END AS document_type
FROM doc_texts
WHERE text IS NOT NULL
