-- Whole 24-hour days each NCR has been open at 2025-01-01.
SELECT ncr_id, CAST(date_sub('day', opened_at, coalesce(closed_at, TIMESTAMP '2025-01-01 00:00:00')) AS BIGINT) AS days_open
FROM ncr_facts
