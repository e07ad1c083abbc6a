-- Purchase orders with their valid lines added up.
WITH typed AS (
  SELECT l.id, l.purchase_order_id, l.ingredient_id, o.supplier_id, o.status, o.notes, o.created,
         TRY_CAST(trim(l.quantity) AS DECIMAL(18,4)) AS quantity, TRY_CAST(trim(l.unit_cost) AS DECIMAL(12,4)) AS unit_cost
  FROM spending l JOIN spending o ON o.id = l.purchase_order_id AND o.record = 'purchase_orders'
  WHERE l.record = 'purchase_lines'
), bought AS (
  SELECT * FROM typed WHERE quantity > 0 AND unit_cost IS NOT NULL AND ingredient_id IS NOT NULL
)
SELECT purchase_order_id AS po_ref, any_value(supplier_id) AS supplier_id, any_value(status) AS status, any_value(notes) AS notes,
       any_value(created) AS ordered_date, COUNT(*) AS line_count, CAST(SUM(quantity * unit_cost) AS DECIMAL(18,2)) AS total,
       CASE WHEN any_value(status) = 'received' THEN any_value(created) END AS received_date
FROM bought GROUP BY purchase_order_id
