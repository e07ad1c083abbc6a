-- Orders whose customer name or number contains 'ar' (any case), newest 100.
WITH m AS (
  SELECT o.*, ROW_NUMBER() OVER (ORDER BY created DESC NULLS LAST, id DESC) AS rnk
  FROM bake_orders o
  WHERE contains(lower(customer_name), 'ar') OR contains(lower(order_number), 'ar')
)
SELECT CAST(m.rnk AS INTEGER) AS rank, m.id, m.order_number, m.customer_name,
       c.name AS customer_record_name, m.status, m.created
FROM m LEFT JOIN customers c ON c.id = m.customer_id
WHERE m.rnk <= 100
