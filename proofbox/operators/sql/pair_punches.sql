-- Shifts from clock punches: accepted when the action differs from the previous punch's.
WITH p AS (
  SELECT DISTINCT ON (id) id AS event_id, employee_id, action_type, created_at, latitude, longitude,
         location_accuracy AS accuracy
  FROM activity_logs WHERE action_type IN ('clock_in', 'clock_out') AND employee_id IS NOT NULL
), j AS (
  SELECT *, action_type <> LAG(action_type, 1, 'clock_out') OVER (
           PARTITION BY employee_id ORDER BY created_at NULLS LAST, event_id) AS acc
  FROM p
), a AS (
  SELECT *, LEAD(event_id) OVER w AS oe, LEAD(created_at) OVER w AS co, LEAD(latitude) OVER w AS ola,
         LEAD(longitude) OVER w AS olo, LEAD(accuracy) OVER w AS oac
  FROM j WHERE acc
  WINDOW w AS (PARTITION BY employee_id ORDER BY created_at NULLS LAST, event_id)
)
SELECT event_id AS in_event_id, employee_id, created_at AS clock_in, oe AS out_event_id, co AS clock_out,
       CASE WHEN ola IS NOT NULL THEN ola ELSE latitude END AS latitude,
       CASE WHEN ola IS NOT NULL THEN olo ELSE longitude END AS longitude,
       CASE WHEN ola IS NOT NULL THEN oac ELSE accuracy END AS accuracy
FROM a WHERE action_type = 'clock_in'
