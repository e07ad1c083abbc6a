-- Punches per employee in event time: accepted when the action differs from the previous punch.
WITH p AS (
  SELECT DISTINCT ON (id) id AS event_id, employee_id, created_at,
         CASE WHEN action_type = 'clock_in' THEN 'in' ELSE 'out' END AS action
  FROM activity_logs
  WHERE action_type IN ('clock_in', 'clock_out') AND employee_id IS NOT NULL
), a AS (
  SELECT *, action <> COALESCE(LAG(action) OVER (PARTITION BY employee_id ORDER BY created_at NULLS LAST, event_id), 'out') AS accepted
  FROM p
), s AS (
  SELECT *, SUM(CASE WHEN accepted AND action = 'in' THEN 1 ELSE 0 END)
              OVER (PARTITION BY employee_id ORDER BY created_at NULLS LAST, event_id ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS k
  FROM a
), ins AS (
  SELECT employee_id, k, created_at AS in_at FROM s WHERE accepted AND action = 'in'
)
SELECT s.event_id, s.employee_id, s.created_at,
       CASE WHEN NOT s.accepted THEN 'rejected' WHEN s.action = 'in' THEN 'opened' ELSE 'closed' END AS event,
       CASE WHEN NOT s.accepted THEN NULL WHEN s.action = 'in' THEN s.created_at ELSE ins.in_at END AS shift_start
FROM s LEFT JOIN ins ON ins.employee_id = s.employee_id AND ins.k = s.k
