-- One nested document per order with its lines and receipts.
WITH l AS (
  SELECT oi.order_id,
         list(struct_pack(id := oi.id, name := oi.name, quantity := oi.quantity, unit_price := oi.unit_price,
                          recipe_id := oi.recipe_id, recipe_name := r.name, prep_mins := r.prep_mins,
                          bake_mins := r.bake_mins) ORDER BY oi.id) AS lines
  FROM order_items oi LEFT JOIN recipes r ON r.id = oi.recipe_id GROUP BY 1
), rc AS (
  SELECT order_id,
         list(struct_pack(id := id, amount := amount, method := method, payment_ref := payment_ref,
                          created := created) ORDER BY created, id) AS receipts
  FROM receipts GROUP BY 1
)
SELECT o.id AS order_id, o.order_number, o.status, o.customer_name, o.pickup_date,
       COALESCE(l.lines, []) AS lines, COALESCE(rc.receipts, []) AS receipts
FROM bake_orders o LEFT JOIN l ON l.order_id = o.id LEFT JOIN rc ON rc.order_id = o.id
