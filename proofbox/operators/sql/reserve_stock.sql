-- Stock given to the orders that wait for the kitchen, by pickup date and id.
WITH needs AS (
  SELECT o.id AS order_id, o.pickup_date, ri.ingredient_id,
         SUM(ROUND(ri.quantity * CASE WHEN COALESCE(oi.quantity, 0) = 0 THEN 1 ELSE oi.quantity END, 3)) AS needed
  FROM bake_orders o JOIN order_items oi ON oi.order_id = o.id
  JOIN recipe_ingredients ri ON ri.recipe_id = oi.recipe_id
  WHERE o.status IN ('pending', 'confirmed') AND o.pickup_date >= DATE '2025-06-30'
  GROUP BY ALL HAVING needed > 0
), shares AS (
  SELECT n.*, GREATEST(COALESCE(i.quantity, 0), 0) - SUM(needed) OVER (
           PARTITION BY ingredient_id ORDER BY n.pickup_date, order_id) + needed AS available
  FROM needs n JOIN ingredients i ON i.id = n.ingredient_id
), given AS (
  SELECT *, GREATEST(LEAST(needed, available), 0) AS reserved FROM shares
)
SELECT order_id, ingredient_id, CAST(needed AS DECIMAL(18,3)) AS needed, CAST(reserved AS DECIMAL(18,4)) AS reserved,
       CAST(needed - reserved AS DECIMAL(18,4)) AS missing,
       MAX(needed - reserved) OVER (PARTITION BY order_id) = 0 AS can_make
FROM given
