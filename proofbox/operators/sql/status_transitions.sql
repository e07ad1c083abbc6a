-- Old and new status per status event.
WITH ev AS (
  SELECT DISTINCT id AS event_id, order_id, status, created AS ts FROM status_events
), v AS (
  SELECT * FROM ev WHERE status IN ('pending', 'confirmed', 'in_production', 'ready', 'delivered', 'cancelled')
), w AS (
  SELECT *, LAG(status) OVER (PARTITION BY order_id ORDER BY ts NULLS LAST, event_id) AS old_status,
         ROW_NUMBER() OVER (PARTITION BY order_id ORDER BY ts DESC NULLS FIRST, event_id DESC) AS pos
  FROM v
)
SELECT event_id, order_id, ts, old_status, status AS new_status,
       status = 'in_production' AND COALESCE(old_status <> 'in_production', true) AS entered_production,
       pos = 1 AS is_current
FROM w
