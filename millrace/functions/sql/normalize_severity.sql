-- severity of every ncr_rows row mapped onto its canonical value; unknown spellings give an error.
WITH k AS (
  SELECT file_path, row_num, severity AS raw,
         translate(upper(regexp_replace(severity, '^[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g')), '- ', '__') AS key
  FROM ncr_rows),
m AS (SELECT *, CASE key WHEN 'LOW' THEN 'LOW' WHEN 'L' THEN 'LOW' WHEN 'MINOR' THEN 'LOW' WHEN 'MEDIUM' THEN 'MEDIUM' WHEN 'MED' THEN 'MEDIUM' WHEN 'M' THEN 'MEDIUM' WHEN 'MODERATE' THEN 'MEDIUM' WHEN 'HIGH' THEN 'HIGH' WHEN 'H' THEN 'HIGH' WHEN 'MAJOR' THEN 'HIGH' WHEN 'CRITICAL' THEN 'CRITICAL' WHEN 'CRIT' THEN 'CRITICAL' WHEN 'C' THEN 'CRITICAL' WHEN 'SEVERE' THEN 'CRITICAL' END AS value FROM k)
SELECT file_path, row_num,
       CASE WHEN raw IS NOT NULL AND raw <> '' THEN value END AS severity,
       CASE WHEN raw IS NOT NULL AND raw <> '' AND value IS NULL THEN 'Unknown NCR severity: ' || key END AS error
FROM m
