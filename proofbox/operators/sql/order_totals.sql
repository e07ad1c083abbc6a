-- Subtotal, 7% tax, discount, total, amount paid and signed balance per order.
WITH lsum AS (
  SELECT order_id, SUM(COALESCE(quantity, 0) * unit_price) AS s FROM order_items GROUP BY 1
), rsum AS (
  SELECT order_id, SUM(amount) AS d FROM receipts GROUP BY 1
), base AS (
  SELECT o.id AS order_id, CAST(COALESCE(l.s, 0) AS DECIMAL(18,2)) AS subtotal,
         CAST(COALESCE(o.discount, 0) AS DECIMAL(18,2)) AS discount,
         CAST(COALESCE(r.d, 0) AS DECIMAL(18,2)) AS deposit_paid
  FROM bake_orders o LEFT JOIN lsum l ON l.order_id = o.id LEFT JOIN rsum r ON r.order_id = o.id
), taxed AS (
  SELECT *, CAST(ROUND(subtotal * 0.07, 2) AS DECIMAL(18,2)) AS tax FROM base
), totals AS (
  SELECT order_id, subtotal, tax, discount, CAST(subtotal + tax - discount AS DECIMAL(18,2)) AS total,
         deposit_paid FROM taxed
)
SELECT order_id, subtotal, tax, discount, total, deposit_paid,
       CAST(total - deposit_paid AS DECIMAL(18,2)) AS balance
FROM totals
