-- Closing stock of every ingredient after all purchases, adjustments and usage in time order.
WITH typed AS (
  SELECT l.id, l.purchase_order_id, l.ingredient_id, o.supplier_id, o.status, o.notes, o.created,
         TRY_CAST(trim(l.quantity) AS DECIMAL(18,4)) AS quantity, TRY_CAST(trim(l.unit_cost) AS DECIMAL(12,4)) AS unit_cost
  FROM spending l JOIN spending o ON o.id = l.purchase_order_id AND o.record = 'purchase_orders'
  WHERE l.record = 'purchase_lines'
), bought AS (
  SELECT * FROM typed WHERE quantity > 0 AND unit_cost IS NOT NULL AND ingredient_id IS NOT NULL
), used AS (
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
), logged AS (
  WITH e AS (
    SELECT DISTINCT ON (id) * FROM activity_logs WHERE action_type IN ('ingredient_deduct', 'inventory_adjust')
  ), v AS (
    SELECT *, CASE WHEN action_type = 'ingredient_deduct' THEN details -> 'amount' ELSE details -> 'delta' END AS dj
    FROM e WHERE details IS NOT NULL AND json_valid(details)
  )
  SELECT id AS event_id, CAST(details ->> 'ingredient_id' AS BIGINT) AS ingredient_id,
         CASE WHEN action_type = 'ingredient_deduct' THEN 'usage' ELSE 'adjust' END AS kind,
         CAST(ROUND(CAST(CAST(dj AS VARCHAR) AS DECIMAL(24,8)), 4) AS DECIMAL(18,4)) AS delta, created_at,
         CASE WHEN action_type = 'ingredient_deduct' THEN CAST(details ->> 'order_id' AS BIGINT) END AS order_id
  FROM v
  WHERE json_type(details -> 'ingredient_id') IN ('UBIGINT', 'BIGINT')
    AND json_type(dj) IN ('UBIGINT', 'BIGINT', 'DOUBLE')
), moves AS (
  SELECT ingredient_id, created AS moment, 1 AS place, id AS event_id, quantity AS delta FROM bought WHERE status = 'received'
  UNION ALL SELECT ingredient_id, created_at, 2, event_id, delta FROM logged WHERE kind = 'adjust'
  UNION ALL SELECT ingredient_id, created_at, 3, event_id, SUM(delta) FROM used GROUP BY ALL
), summed AS (
  SELECT *, SUM(delta) OVER (PARTITION BY ingredient_id ORDER BY moment NULLS FIRST, place, event_id ROWS UNBOUNDED PRECEDING) AS so_far
  FROM moves
), changes AS (
  SELECT ingredient_id, SUM(delta) AS total, MIN(so_far) FILTER (place > 1) AS lowest, SUM(delta) FILTER (place = 1) AS purchased,
         SUM(delta) FILTER (place = 2) AS adjusted, SUM(delta) FILTER (place = 3) AS used
  FROM summed GROUP BY 1
), costs AS (
  SELECT ingredient_id, arg_max(unit_cost, (created, id)) AS cost FROM bought WHERE status = 'received' GROUP BY 1
), stock AS (
  SELECT i.id AS ingredient_id, COALESCE(i.quantity, 0) AS opening_stock, COALESCE(purchased, 0) AS purchased,
         COALESCE(adjusted, 0) AS adjusted, COALESCE(used, 0) AS used, reorder_level,
         COALESCE(i.quantity, 0) + COALESCE(total, 0) - LEAST(0, COALESCE(COALESCE(i.quantity, 0) + lowest, 0)) AS closing_stock,
         COALESCE(cost, cost_per_unit, 0) AS cost_per_unit
  FROM ingredients i LEFT JOIN changes c ON c.ingredient_id = i.id LEFT JOIN costs k ON k.ingredient_id = i.id
)
SELECT * EXCLUDE (reorder_level), round(CAST(closing_stock AS DECIMAL(22,4)) * cost_per_unit, 2) AS stock_value,
       CASE WHEN closing_stock <= 0 THEN 'OUT' WHEN closing_stock <= reorder_level THEN 'LOW' ELSE 'OK' END AS state
FROM stock
