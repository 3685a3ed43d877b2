-- Open NCRs aged over 30 days per severity, CRITICAL first.
SELECT severity, count(*)::BIGINT AS count
FROM ncr_facts
WHERE status IN ('OPEN', 'IN_REVIEW')
  AND date_sub('day', opened_at, coalesce(closed_at, TIMESTAMP '2025-01-01 00:00:00')) > 30
GROUP BY severity
ORDER BY list_position(['LOW','MEDIUM','HIGH','CRITICAL'], severity) DESC
