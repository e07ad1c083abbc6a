-- Profit, margin, band and suggested prices per recipe from its rounded ingredient cost.
WITH per AS (
  SELECT ri.recipe_id, ROUND(SUM(ri.quantity * COALESCE(i.cost_per_unit, 0)), 2) AS cost
  FROM recipe_ingredients ri JOIN ingredients i ON i.id = ri.ingredient_id
  GROUP BY 1
), c AS (
  SELECT r.id AS recipe_id, r.base_price, CAST(COALESCE(p.cost, 0) AS DECIMAL(18,2)) AS cost
  FROM recipes r LEFT JOIN per p ON p.recipe_id = r.id
), m AS (
  SELECT *, base_price > 0 AND cost > 0 AS priced,
         ROUND((base_price - cost) / base_price * 100, 2) AS mp FROM c
)
SELECT recipe_id, base_price, cost,
       CASE WHEN priced THEN CAST(base_price - cost AS DECIMAL(18,2)) END AS profit,
       CASE WHEN priced THEN CAST(mp AS DECIMAL(9,2)) END AS margin_pct,
       CASE WHEN priced THEN CASE WHEN mp >= 50 THEN 'high' WHEN mp >= 25 THEN 'medium' ELSE 'low' END END AS band,
       CASE WHEN cost > 0 THEN CAST(ROUND(cost / 0.70, 2) AS DECIMAL(18,2)) END AS price_at_30,
       CASE WHEN cost > 0 THEN CAST(ROUND(cost / 0.50, 2) AS DECIMAL(18,2)) END AS price_at_50,
       CASE WHEN cost > 0 THEN CAST(ROUND(cost / 0.35, 2) AS DECIMAL(18,2)) END AS price_at_65
FROM m
