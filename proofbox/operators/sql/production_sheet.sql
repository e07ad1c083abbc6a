-- Per active order and ingredient name: summed need and the first contributing line's stock data.
WITH act AS (
  SELECT id FROM bake_orders WHERE status IN ('pending', 'confirmed', 'in_production')
), lines AS (
  SELECT oi.order_id, oi.id AS line_id, oi.recipe_id,
         CASE WHEN oi.quantity IS NULL OR oi.quantity = 0 THEN 1 ELSE oi.quantity END AS q1
  FROM order_items oi JOIN act ON act.id = oi.order_id
  WHERE oi.recipe_id IS NOT NULL
), rows_ AS (
  SELECT l.order_id, i.name AS ingredient_name, l.line_id, ri.id AS bom_id,
         i.unit, i.location, i.quantity AS stock, ROUND(ri.quantity * l.q1, 3) AS need
  FROM lines l JOIN recipe_ingredients ri ON ri.recipe_id = l.recipe_id
  JOIN ingredients i ON i.id = ri.ingredient_id
), per AS (
  SELECT order_id, ingredient_name, SUM(need) AS needed,
         arg_min(unit, [line_id, bom_id]) AS unit,
         arg_min(location, [line_id, bom_id]) AS location,
         arg_min(stock, [line_id, bom_id]) AS stock
  FROM rows_ GROUP BY 1, 2
)
SELECT order_id, ingredient_name, CAST(needed AS DECIMAL(18,3)) AS needed, unit, location, stock,
       CASE WHEN stock <= 0 THEN 'OUT' WHEN stock < needed THEN 'LOW' ELSE 'OK' END AS state
FROM per
