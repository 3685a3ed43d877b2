-- Each month with an event, and the NCRs that were open when it ended, counted one by one.
WITH months AS (
  SELECT site, date_trunc('month', inspection_date)::DATE AS month FROM inspection_facts
  UNION SELECT site, date_trunc('month', opened_at)::DATE FROM ncr_facts
  UNION SELECT site, date_trunc('month', closed_at)::DATE FROM ncr_facts WHERE closed_at IS NOT NULL
  UNION SELECT site, date_trunc('month', event_date)::DATE FROM maintenance_facts
), ends AS (SELECT site, month, (month + INTERVAL 1 MONTH)::TIMESTAMP AS e FROM months),
i AS (
  SELECT site, date_trunc('month', inspection_date)::DATE AS month, count(*) AS inspections, count(*) FILTER (result = 'FAIL') AS failures
  FROM inspection_facts GROUP BY ALL
), o AS (SELECT site, date_trunc('month', opened_at)::DATE AS month, count(*) AS n FROM ncr_facts GROUP BY ALL),
c AS (SELECT site, date_trunc('month', closed_at)::DATE AS month, count(*) AS n FROM ncr_facts GROUP BY ALL),
s AS (
  SELECT ends.site, ends.month, count(*) AS n, count(*) FILTER (opened_at <= e - INTERVAL 744 HOUR) AS late
  FROM ends JOIN ncr_facts n ON n.site = ends.site AND opened_at < e
    AND (closed_at >= e OR (closed_at IS NULL AND status IN ('OPEN', 'IN_REVIEW')))
  GROUP BY ALL
), m AS (
  SELECT site, date_trunc('month', event_date)::DATE AS month, count(*) FILTER (event_type IN ('Breakdown', 'Corrective')) AS n, sum(downtime_hours) AS h
  FROM maintenance_facts GROUP BY ALL
)
SELECT ends.site, ends.month, coalesce(i.inspections, 0), coalesce(i.failures, 0),
  (((i.failures * 20000 + i.inspections) // (2 * i.inspections)) / 100)::DECIMAL(10, 2),
  coalesce(o.n, 0), coalesce(c.n, 0), coalesce(s.n, 0), coalesce(s.late, 0), coalesce(m.n, 0), coalesce(m.h, 0)
FROM ends LEFT JOIN i USING (site, month) LEFT JOIN o USING (site, month) LEFT JOIN c USING (site, month)
  LEFT JOIN s USING (site, month) LEFT JOIN m USING (site, month)
