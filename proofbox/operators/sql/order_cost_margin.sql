-- Per order with lines: revenue, ingredient cost of recipe lines, gross profit and margin.
WITH per_recipe AS (
  SELECT ri.recipe_id, ROUND(SUM(ri.quantity * COALESCE(i.cost_per_unit, 0)), 2) AS rc
  FROM recipe_ingredients ri LEFT JOIN ingredients i ON i.id = ri.ingredient_id
  GROUP BY 1
), rc AS (
  SELECT r.id AS recipe_id, COALESCE(p.rc, 0) AS rc FROM recipes r LEFT JOIN per_recipe p ON p.recipe_id = r.id
), lines AS (
  SELECT oi.* FROM order_items oi WHERE oi.order_id IN (SELECT id FROM bake_orders)
), rev AS (
  SELECT order_id, SUM(COALESCE(quantity, 0) * unit_price) AS revenue FROM lines GROUP BY 1
), cost AS (
  SELECT l.order_id,
         SUM(CASE WHEN l.quantity IS NULL OR l.quantity = 0 THEN 1 ELSE l.quantity END * rc.rc) AS ic
  FROM lines l JOIN rc ON rc.recipe_id = l.recipe_id GROUP BY 1
)
SELECT rev.order_id, CAST(rev.revenue AS DECIMAL(18,2)) AS revenue,
       CAST(COALESCE(cost.ic, 0) AS DECIMAL(18,2)) AS ingredient_cost,
       CAST(rev.revenue - COALESCE(cost.ic, 0) AS DECIMAL(18,2)) AS gross_profit,
       CAST(CASE WHEN rev.revenue > 0 THEN ROUND((rev.revenue - COALESCE(cost.ic, 0)) / rev.revenue * 100, 2) END AS DOUBLE) AS margin_pct
FROM rev LEFT JOIN cost ON cost.order_id = rev.order_id
