-- Record kind of each landed file by its lower-cased name, first hit wins.
SELECT file_path,
       CASE WHEN contains(lower(filename), 'inspection') THEN 'inspection'
            WHEN contains(lower(filename), 'ncr') THEN 'ncr'
            WHEN contains(lower(filename), 'maint') THEN 'maintenance' END AS record_kind
FROM landing_files
