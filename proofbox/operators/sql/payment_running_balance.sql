-- Balance and paid-in-full flag after every kept ledger row.
WITH known AS (
  SELECT r.* FROM receipts r WHERE r.order_id IN (SELECT id FROM bake_orders) AND r.amount <> 0
), flagged AS (
  SELECT known.*, trim(COALESCE(payment_ref, '')) = '' AS blank,
         MIN(id) OVER (PARTITION BY CASE WHEN trim(COALESCE(payment_ref, '')) = '' THEN NULL ELSE payment_ref END) AS kept_id
  FROM known
), ledger AS (
  SELECT id, order_id, amount, COALESCE(method, '') AS method, payment_ref, notes, created,
         CASE WHEN amount > 0 THEN 'payment' ELSE 'refund' END AS kind
  FROM flagged WHERE blank OR id = kept_id
), lsum AS (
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
), run AS (
  SELECT id AS receipt_id, order_id, amount,
         ROW_NUMBER() OVER (PARTITION BY order_id ORDER BY created, id) AS seq,
         SUM(amount) OVER (PARTITION BY order_id ORDER BY created, id ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS dep
  FROM ledger
)
SELECT r.receipt_id, r.order_id, CAST(r.seq AS INTEGER) AS seq, r.amount,
       CAST(r.dep AS DECIMAL(18,2)) AS deposit_paid,
       CAST(GREATEST(0, t.total - r.dep) AS DECIMAL(18,2)) AS balance_due,
       GREATEST(0, t.total - r.dep) <= 0.01 AND (r.amount > 0 OR r.dep > 0) AS paid_in_full
FROM run r JOIN totals t ON t.order_id = r.order_id
