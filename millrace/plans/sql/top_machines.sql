-- The ten machines with most Breakdown or Corrective events; share over the returned rows, half to even.
WITH g AS (
  SELECT machine_id || ' - ' || coalesce(machine_description, '') AS category,
         count(DISTINCT event_id)::BIGINT AS failure_count
  FROM maintenance_facts WHERE event_type IN ('Breakdown', 'Corrective')
  GROUP BY machine_id, machine_description
  ORDER BY failure_count DESC, category LIMIT 10),
t AS (SELECT sum(failure_count)::BIGINT AS total FROM g),
q AS (SELECT category, failure_count, total, (failure_count * 10000) // total AS q,
             (failure_count * 10000) % total AS r FROM g, t)
SELECT category, failure_count,
       CAST(CAST(q + CASE WHEN 2 * r > total OR (2 * r = total AND q % 2 = 1) THEN 1 ELSE 0 END AS DECIMAL(20,0)) / 100
            AS DECIMAL(10,2)) AS percentage
FROM q
ORDER BY failure_count DESC, category
