-- Stock value per active supplier (no purchase orders are recorded).
WITH per AS (
  SELECT supplier_id, COUNT(*) AS n,
         SUM(CASE WHEN cost_per_unit > 0 THEN quantity * cost_per_unit END) AS v
  FROM ingredients GROUP BY 1
)
SELECT s.id AS supplier_id, s.name AS supplier_name, CAST(COALESCE(p.n, 0) AS BIGINT) AS ingredient_count,
       CAST(COALESCE(ROUND(p.v, 2), 0) AS DECIMAL(18,2)) AS spend, 'stock_value' AS basis
FROM suppliers s LEFT JOIN per p ON p.supplier_id = s.id WHERE s.active
