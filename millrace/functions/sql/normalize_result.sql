-- result of every inspection_rows row mapped onto its canonical value; unknown spellings give an error.
WITH k AS (
  SELECT file_path, row_num, result AS raw,
         translate(upper(regexp_replace(result, '^[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g')), '- ', '__') AS key
  FROM inspection_rows),
m AS (SELECT *, CASE key WHEN 'PASS' THEN 'PASS' WHEN 'PASSED' THEN 'PASS' WHEN 'OK' THEN 'PASS' WHEN 'GOOD' THEN 'PASS' WHEN 'FAIL' THEN 'FAIL' WHEN 'FAILED' THEN 'FAIL' WHEN 'REJECT' THEN 'FAIL' WHEN 'REJECTED' THEN 'FAIL' WHEN 'CONDITIONAL' THEN 'CONDITIONAL' WHEN 'COND' THEN 'CONDITIONAL' WHEN 'PARTIAL' THEN 'CONDITIONAL' END AS value FROM k)
SELECT file_path, row_num,
       CASE WHEN raw IS NOT NULL AND raw <> '' THEN value END AS result,
       CASE WHEN raw IS NOT NULL AND raw <> '' AND value IS NULL THEN 'Unknown inspection result: ' || key END AS error
FROM m
