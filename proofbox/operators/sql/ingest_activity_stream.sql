-- One row per distinct event id with its UTC event date.
SELECT DISTINCT ON (id) *, CAST(created_at AS DATE) AS event_date FROM activity_logs
