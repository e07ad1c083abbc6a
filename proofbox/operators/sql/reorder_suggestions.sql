-- Ingredients of active suppliers to reorder, up to 1.5 x the reorder level.
WITH r AS (
  SELECT s.id AS supplier_id, s.name AS supplier_name, i.id AS ingredient_id, i.name AS ingredient_name,
         i.unit, i.quantity, i.reorder_level,
         CAST(GREATEST(1, ROUND(1.5 * i.reorder_level - i.quantity, 1)) AS DECIMAL(18,1)) AS order_qty,
         CAST(CASE WHEN i.cost_per_unit > 0 THEN i.cost_per_unit ELSE 0 END AS DECIMAL(12,4)) AS unit_price
  FROM ingredients i JOIN suppliers s ON s.id = i.supplier_id
  WHERE s.active AND i.reorder_level > 0 AND i.quantity <= i.reorder_level
)
SELECT *, CAST(ROUND(order_qty * unit_price, 2) AS DECIMAL(18,2)) AS est_cost FROM r
