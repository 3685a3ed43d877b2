-- Overdue open NCRs per supplier: count, mean and maximum age.
WITH aged AS (
  SELECT supplier, CAST(date_sub('day', opened_at, coalesce(closed_at, TIMESTAMP '2025-01-01 00:00:00')) AS BIGINT) AS days_open
  FROM ncr_facts WHERE status IN ('OPEN', 'IN_REVIEW') AND supplier IS NOT NULL)
SELECT supplier, count(*)::BIGINT AS overdue_count, avg(days_open)::DOUBLE AS avg_days_open,
       max(days_open)::BIGINT AS max_days_open
FROM aged WHERE days_open > 30
GROUP BY supplier
ORDER BY overdue_count DESC, supplier
