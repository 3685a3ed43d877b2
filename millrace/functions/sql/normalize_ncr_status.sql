-- status of every ncr_rows row mapped onto its canonical value; unknown spellings give an error.
WITH k AS (
  SELECT file_path, row_num, status AS raw,
         translate(upper(regexp_replace(status, '^[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g')), '- ', '__') AS key
  FROM ncr_rows),
m AS (SELECT *, CASE key WHEN 'OPEN' THEN 'OPEN' WHEN 'OPENED' THEN 'OPEN' WHEN 'NEW' THEN 'OPEN' WHEN 'IN_REVIEW' THEN 'IN_REVIEW' WHEN 'REVIEW' THEN 'IN_REVIEW' WHEN 'REVIEWING' THEN 'IN_REVIEW' WHEN 'CLOSED' THEN 'CLOSED' WHEN 'CLOSE' THEN 'CLOSED' WHEN 'RESOLVED' THEN 'CLOSED' WHEN 'CANCELLED' THEN 'CANCELLED' WHEN 'CANCELED' THEN 'CANCELLED' WHEN 'CANCEL' THEN 'CANCELLED' END AS value FROM k)
SELECT file_path, row_num,
       CASE WHEN raw IS NOT NULL AND raw <> '' THEN value END AS status,
       CASE WHEN raw IS NOT NULL AND raw <> '' AND value IS NULL THEN 'Unknown NCR status: ' || key END AS error
FROM m
