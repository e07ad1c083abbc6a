-- Punches that were not accepted: an in during a shift, or an out without one.
WITH p AS (
  SELECT DISTINCT ON (id) id AS event_id, employee_id, action_type, created_at
  FROM activity_logs WHERE action_type IN ('clock_in', 'clock_out') AND employee_id IS NOT NULL
), a AS (
  SELECT *, action_type <> COALESCE(LAG(action_type) OVER (PARTITION BY employee_id ORDER BY created_at NULLS LAST, event_id), 'clock_out') AS accepted
  FROM p
)
SELECT event_id, employee_id, action_type, created_at,
       CASE WHEN action_type = 'clock_in' THEN 'in_during_shift' ELSE 'out_without_shift' END AS reason
FROM a WHERE NOT accepted
