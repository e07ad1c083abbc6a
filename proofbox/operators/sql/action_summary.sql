-- Per action type since 2025-06-23 00:00 UTC.
WITH e AS (SELECT DISTINCT ON (id) * FROM activity_logs WHERE created_at >= TIMESTAMPTZ '2025-06-23 00:00:00+00'),
g AS (
  SELECT action_type, COUNT(*) AS event_count, COUNT(DISTINCT employee_id) AS distinct_employees,
         MIN(created_at) AS first_seen, MAX(created_at) AS last_seen
  FROM e GROUP BY 1
)
SELECT CAST(ROW_NUMBER() OVER (ORDER BY event_count DESC, action_type) AS INTEGER) AS rank, * FROM g
