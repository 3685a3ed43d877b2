-- Weekly (Monday) failure counts and rate from 2024-10-08, newest first.
SELECT CAST(date_trunc('week', inspection_date) AS DATE) AS period_start,
       count(*) FILTER (WHERE result = 'FAIL')::BIGINT AS failure_count,
       count(*)::BIGINT AS inspection_count,
       CAST(CAST((count(*) FILTER (WHERE result = 'FAIL') * 20000 + count(*)) // (2 * count(*)) AS DECIMAL(20,0)) / 100
            AS DECIMAL(10,2)) AS failure_rate
FROM inspection_facts
WHERE inspection_date >= DATE '2024-10-08'
GROUP BY 1 ORDER BY 1 DESC
