-- Each NCR row's cleaned inspection reference, kept only when it names a stored inspection.
WITH r AS (
  SELECT file_path, row_num,
         nullif(regexp_replace(linked_inspection_id, '^[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), '') AS ref
  FROM ncr_rows)
SELECT r.file_path, r.row_num, CASE WHEN i.inspection_id IS NOT NULL THEN r.ref END AS linked_inspection_id
FROM r LEFT JOIN (SELECT DISTINCT inspection_id FROM inspection_facts) i ON i.inspection_id = r.ref
