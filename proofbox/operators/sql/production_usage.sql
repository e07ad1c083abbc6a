-- Stock used per bill-of-materials line each time an order enters production.
WITH ev AS (
  SELECT DISTINCT id AS event_id, order_id, status, created AS ts FROM status_events
), v AS (
  SELECT * FROM ev WHERE status IN ('pending', 'confirmed', 'in_production', 'ready', 'delivered', 'cancelled')
), w AS (
  SELECT *, LAG(status) OVER (PARTITION BY order_id ORDER BY ts NULLS LAST, event_id) AS old_status FROM v
), entered AS (
  SELECT event_id, order_id, ts FROM w WHERE status = 'in_production' AND COALESCE(old_status <> 'in_production', true)
)
SELECT e.event_id, e.order_id, i.id AS order_item_id, ri.ingredient_id, 'usage' AS kind,
       CAST(-(ri.quantity * CASE WHEN COALESCE(i.quantity, 0) = 0 THEN 1 ELSE i.quantity END) AS DECIMAL(18,4)) AS delta,
       e.ts AS created_at
FROM entered e JOIN order_items i ON i.order_id = e.order_id AND i.recipe_id IS NOT NULL
JOIN recipe_ingredients ri ON ri.recipe_id = i.recipe_id
