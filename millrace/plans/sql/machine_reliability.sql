-- One row per failure, with the failure before it and the latest service of an earlier day.
WITH failures AS (
  SELECT f.site, f.machine_id, f.event_date, f.downtime_hours,
    f.event_date - lag(f.event_date) OVER (PARTITION BY f.site, f.machine_id ORDER BY f.event_date) AS gap,
    f.event_date - (SELECT max(s.event_date) FROM maintenance_facts s WHERE s.event_type = 'Preventive'
      AND s.site = f.site AND s.machine_id = f.machine_id AND s.event_date < f.event_date) AS age
  FROM maintenance_facts f WHERE f.event_type IN ('Breakdown', 'Corrective')
), sums AS (
  SELECT site, machine_id, count(*) AS n, sum(gap) * 100 AS days, max(gap) AS longest,
    (sum(downtime_hours) * 100)::BIGINT AS hours, count(downtime_hours) AS timed, sum(age) * 100 AS ages, count(age) AS aged
  FROM failures GROUP BY ALL
)
SELECT site, machine_id, n, CASE WHEN n > 1 THEN (((2 * days + n - 1) // (2 * (n - 1))) / 100)::DECIMAL(10, 2) END, longest,
  CASE WHEN timed > 0 THEN (((2 * hours + timed) // (2 * timed)) / 100)::DECIMAL(10, 2) END,
  CASE WHEN aged > 0 THEN (((2 * ages + aged) // (2 * aged)) / 100)::DECIMAL(10, 2) END
FROM sums
