WITH chosen AS (
  SELECT DISTINCT i.order_id, i.recipe_id
  FROM order_items i JOIN bake_orders o ON o.id = i.order_id
  WHERE i.recipe_id IS NOT NULL AND o.status <> 'cancelled'
),
each_one AS (SELECT recipe_id, count(*) AS n FROM chosen GROUP BY recipe_id),
pairs AS (
  SELECT a.recipe_id AS recipe_a, b.recipe_id AS recipe_b, count(*) AS orders_together
  FROM chosen a JOIN chosen b ON a.order_id = b.order_id AND a.recipe_id < b.recipe_id
  GROUP BY ALL
)
SELECT p.recipe_a, p.recipe_b, p.orders_together, x.n AS orders_a, y.n AS orders_b,
       p.orders_together::DOUBLE * (SELECT count(DISTINCT order_id) FROM chosen) / (x.n::DOUBLE * y.n) AS lift
FROM pairs p JOIN each_one x ON x.recipe_id = p.recipe_a JOIN each_one y ON y.recipe_id = p.recipe_b
