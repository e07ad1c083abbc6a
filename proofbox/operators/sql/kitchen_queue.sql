-- Active orders by pickup, each line and each of its recipe's ingredient needs against stock.
WITH act AS (
  SELECT id, pickup_date, pickup_time,
         ROW_NUMBER() OVER (ORDER BY pickup_date NULLS LAST, pickup_time NULLS LAST, id) AS rnk
  FROM bake_orders WHERE status IN ('pending', 'confirmed', 'in_production')
), bom AS (
  SELECT ri.recipe_id, ri.id AS bom_line_id, ri.ingredient_id, i.name AS ingredient_name,
         ri.quantity AS bq, i.quantity AS stock
  FROM recipe_ingredients ri JOIN ingredients i ON i.id = ri.ingredient_id
), lines AS (
  SELECT oi.*, CASE WHEN oi.quantity IS NULL OR oi.quantity = 0 THEN 1 ELSE oi.quantity END AS q1
  FROM order_items oi
)
SELECT CAST(a.rnk AS INTEGER) AS rank, a.id AS order_id, a.pickup_date, a.pickup_time,
       l.id AS line_id, l.name AS line_name, CAST(l.q1 AS INTEGER) AS qty1, l.recipe_id,
       r.prep_mins, r.bake_mins, b.bom_line_id, b.ingredient_id, b.ingredient_name,
       CAST(ROUND(b.bq * l.q1, 2) AS DECIMAL(18,2)) AS needed, b.stock,
       CASE WHEN b.bom_line_id IS NULL THEN NULL
            WHEN b.stock <= 0 THEN 'OUT'
            WHEN b.stock < ROUND(b.bq * l.q1, 2) THEN 'LOW' ELSE 'OK' END AS state
FROM act a JOIN lines l ON l.order_id = a.id
LEFT JOIN recipes r ON r.id = l.recipe_id
LEFT JOIN bom b ON b.recipe_id = l.recipe_id
