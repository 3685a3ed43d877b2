-- The ten part number and description pairs with most FAIL inspections; share before the limit.
WITH g AS (
  SELECT part_number || ' - ' || coalesce(part_description, '') AS category, count(*)::BIGINT AS failure_count
  FROM inspection_facts WHERE result = 'FAIL' AND part_number IS NOT NULL
  GROUP BY part_number, part_description),
t AS (SELECT sum(failure_count)::BIGINT AS total FROM g)
SELECT category, failure_count,
       CAST(CAST((failure_count * 20000 + total) // (2 * total) AS DECIMAL(20,0)) / 100 AS DECIMAL(10,2)) AS percentage
FROM g, t
ORDER BY failure_count DESC, category
LIMIT 10
