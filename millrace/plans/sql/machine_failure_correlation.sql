-- Breakdown/Corrective events per machine and distinct FAIL inspections at the same site within 7 days.
WITH ev AS (
  SELECT * FROM maintenance_facts WHERE event_type IN ('Breakdown', 'Corrective')),
counts AS (
  SELECT machine_id, machine_description, count(DISTINCT event_id)::BIGINT AS maintenance_events
  FROM ev GROUP BY machine_id, machine_description),
rel AS (
  SELECT e.machine_id, e.machine_description, count(DISTINCT i.inspection_id)::BIGINT AS related_failures
  FROM ev e JOIN inspection_facts i
    ON i.site = e.site AND i.result = 'FAIL'
   AND i.inspection_date BETWEEN e.event_date - INTERVAL 7 DAY AND e.event_date + INTERVAL 7 DAY
  GROUP BY e.machine_id, e.machine_description)
SELECT c.machine_id, c.machine_description, c.maintenance_events,
       coalesce(r.related_failures, 0)::BIGINT AS related_failures
FROM counts c LEFT JOIN rel r
  ON r.machine_id IS NOT DISTINCT FROM c.machine_id AND r.machine_description IS NOT DISTINCT FROM c.machine_description
ORDER BY maintenance_events DESC, related_failures DESC, machine_id NULLS LAST, machine_description NULLS LAST
LIMIT 10
