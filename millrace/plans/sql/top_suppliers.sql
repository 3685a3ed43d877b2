-- The ten suppliers with most FAIL inspections; share over all supplier failures.
WITH g AS (
  SELECT supplier AS category, count(*)::BIGINT AS failure_count
  FROM inspection_facts WHERE result = 'FAIL' AND supplier IS NOT NULL GROUP BY supplier),
t AS (SELECT sum(failure_count)::BIGINT AS total FROM g)
SELECT category, failure_count,
       CAST(CAST((failure_count * 20000 + total) // (2 * total) AS DECIMAL(20,0)) / 100 AS DECIMAL(10,2)) AS percentage
FROM g, t
ORDER BY failure_count DESC, category
LIMIT 10
