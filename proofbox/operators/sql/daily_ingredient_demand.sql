-- Ingredient need per pickup date for open orders due on or after 2025-06-30.
WITH due AS (
  SELECT id, pickup_date FROM bake_orders
  WHERE status NOT IN ('delivered', 'cancelled') AND pickup_date >= DATE '2025-06-30'
), lines AS (
  SELECT due.pickup_date, oi.order_id, oi.recipe_id,
         CASE WHEN oi.quantity IS NULL OR oi.quantity = 0 THEN 1 ELSE oi.quantity END AS q1
  FROM order_items oi JOIN due ON due.id = oi.order_id
  WHERE oi.recipe_id IS NOT NULL
), needs AS (
  SELECT l.pickup_date, ri.ingredient_id, l.order_id, ROUND(ri.quantity * l.q1, 3) AS need
  FROM lines l JOIN recipe_ingredients ri ON ri.recipe_id = l.recipe_id
  JOIN ingredients i ON i.id = ri.ingredient_id
)
SELECT n.pickup_date, n.ingredient_id,
       CAST(SUM(n.need) AS DECIMAL(18,3)) AS needed,
       COUNT(DISTINCT n.order_id) AS order_count,
       CAST(ROUND(SUM(n.need) * COALESCE(i.cost_per_unit, 0), 2) AS DECIMAL(18,2)) AS needed_cost
FROM needs n JOIN ingredients i ON i.id = n.ingredient_id
GROUP BY n.pickup_date, n.ingredient_id, i.cost_per_unit
