-- Runs started at or after 2025-01-13 per stage and status, in declaration order.
SELECT stage, status, count(*)::BIGINT AS run_count, sum(rows_failed)::BIGINT AS total_rows_failed
FROM run_log
WHERE started_at >= TIMESTAMP '2025-01-20 00:00:00' - INTERVAL 7 DAY
GROUP BY stage, status
ORDER BY list_position(['RECEIVE','PARSE_CSV','NORMALIZE','VALIDATE','PERSIST'], stage),
         list_position(['PENDING','RUNNING','SUCCESS','FAILED','PARTIAL'], status)
