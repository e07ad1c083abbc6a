-- Newest located events (30 days), latest alerts and the last backup, as of 2025-06-30.
WITH e AS (SELECT DISTINCT ON (id) id, action_type, employee_id, latitude, longitude, created_at FROM activity_logs),
v AS (
  SELECT 'geo' AS view, ROW_NUMBER() OVER (ORDER BY created_at DESC NULLS LAST, id DESC) AS rank, * FROM e
  WHERE latitude IS NOT NULL AND created_at >= TIMESTAMPTZ '2025-05-31 00:00:00+00'
  UNION ALL
  SELECT 'alerts', ROW_NUMBER() OVER (ORDER BY created_at DESC NULLS LAST, id DESC), * FROM e
  WHERE action_type IN ('ingredient_deduct', 'delete_order_item', 'backup_download', 'backup_email_manual', 'backup_auto')
  UNION ALL
  SELECT 'last_backup', ROW_NUMBER() OVER (ORDER BY created_at DESC NULLS LAST, id DESC), * FROM e
  WHERE action_type IN ('backup_download', 'backup_email_manual', 'backup_auto')
)
SELECT view, CAST(rank AS INTEGER) AS rank, id, action_type, employee_id, latitude, longitude, created_at FROM v
WHERE (view = 'geo' AND rank <= 100) OR (view = 'alerts' AND rank <= 10) OR (view = 'last_backup' AND rank = 1)
