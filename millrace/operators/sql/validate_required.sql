-- One message per required inspection field that is NULL or only white space, in field order.
SELECT file_path, row_num,
       list_filter([
         CASE WHEN inspection_id IS NULL OR regexp_full_match(inspection_id, '[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]*') THEN 'Row ' || row_num || ': Missing required field ''inspection_id''' END,
         CASE WHEN site IS NULL OR regexp_full_match(site, '[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]*') THEN 'Row ' || row_num || ': Missing required field ''site''' END,
         CASE WHEN inspection_date IS NULL OR regexp_full_match(inspection_date, '[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]*') THEN 'Row ' || row_num || ': Missing required field ''inspection_date''' END,
         CASE WHEN result IS NULL OR regexp_full_match(result, '[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]*') THEN 'Row ' || row_num || ': Missing required field ''result''' END
       ], lambda x: x IS NOT NULL) AS errors
FROM inspection_rows
