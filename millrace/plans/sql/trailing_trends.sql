-- Monthly failure counts and rate for inspections at or after 2023-12-31 00:00.
SELECT CAST(date_trunc('month', inspection_date) AS DATE) AS month_start,
       count(*) FILTER (WHERE result = 'FAIL')::BIGINT AS failure_count,
       count(*)::BIGINT AS total_inspections,
       CAST(CAST((count(*) FILTER (WHERE result = 'FAIL') * 20000 + count(*)) // (2 * count(*)) AS DECIMAL(20,0)) / 100
            AS DECIMAL(10,2)) AS failure_rate_pct
FROM inspection_facts
WHERE CAST(inspection_date AS TIMESTAMP) >= TIMESTAMP '2024-12-31 00:00:00' - INTERVAL 12 MONTH
GROUP BY 1 ORDER BY 1 DESC
