-- CSV files (name ending in '.csv', case-sensitive) ranked by path within their folder.
SELECT regexp_extract(file_path, '^(.*)/[^/]*$', 1) AS folder, file_path, filename,
       row_number() OVER (PARTITION BY regexp_extract(file_path, '^(.*)/[^/]*$', 1) ORDER BY file_path)::BIGINT AS position
FROM landing_files
WHERE ends_with(filename, '.csv')
ORDER BY file_path
