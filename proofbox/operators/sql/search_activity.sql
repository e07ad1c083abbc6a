-- Audit search over 2025-06-01 .. 2025-06-30 (UTC days), newest 500, with display actor.
WITH e AS (
  SELECT DISTINCT ON (id) * FROM activity_logs
  WHERE created_at >= TIMESTAMPTZ '2025-06-01 00:00:00+00' AND created_at < TIMESTAMPTZ '2025-07-01 00:00:00+00'
), r AS (
  SELECT e.*, m.name AS emp_name,
         ROW_NUMBER() OVER (ORDER BY e.created_at DESC NULLS LAST, e.id DESC) AS rnk
  FROM e LEFT JOIN employees m ON m.id = e.employee_id
)
SELECT CAST(rnk AS INTEGER) AS rank, id, action_type,
       CASE WHEN emp_name IS NOT NULL THEN emp_name || ' (' || CAST(employee_id AS VARCHAR) || ')'
            WHEN employee_id IS NOT NULL THEN 'ID: ' || CAST(employee_id AS VARCHAR)
            WHEN user_id IS NOT NULL THEN CAST(user_id AS VARCHAR)
            ELSE 'System' END AS actor,
       ip_address, created_at, details
FROM r WHERE rnk <= 500
