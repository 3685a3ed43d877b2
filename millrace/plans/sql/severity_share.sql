-- Count and share (half away from zero, 2 places) of overdue NCRs per severity.
WITH c AS (
  SELECT severity, count(*)::BIGINT AS n
  FROM ncr_facts
  WHERE status IN ('OPEN', 'IN_REVIEW')
    AND date_sub('day', opened_at, coalesce(closed_at, TIMESTAMP '2025-01-01 00:00:00')) > 30
  GROUP BY severity), t AS (SELECT sum(n)::BIGINT AS total FROM c)
SELECT severity, n AS count,
       CAST(CAST((n * 20000 + total) // (2 * total) AS DECIMAL(20,0)) / 100 AS DECIMAL(10,2)) AS percentage
FROM c, t
ORDER BY list_position(['LOW','MEDIUM','HIGH','CRITICAL'], severity) DESC
