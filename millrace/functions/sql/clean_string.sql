-- Supplier stripped of white space at both ends, empty made NULL, then cut to 200 characters.
SELECT file_path, row_num,
       CASE WHEN s = '' THEN NULL ELSE substring(s, 1, 200) END AS supplier
FROM (SELECT file_path, row_num, regexp_replace(supplier, '^[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') AS s FROM inspection_rows)
