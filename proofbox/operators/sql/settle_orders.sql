-- Final settlement per order.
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
), led AS (
  SELECT order_id, SUM(amount) AS dep, COUNT(*) AS n,
         arg_max(amount, [CAST(created IS NULL AS BIGINT), COALESCE(epoch_us(created), 0), id]) AS last_amount
  FROM ledger GROUP BY 1
), settled AS (
  SELECT t.order_id, t.total, CAST(COALESCE(l.dep, 0) AS DECIMAL(18,2)) AS deposit_paid,
         CAST(GREATEST(0, t.total - COALESCE(l.dep, 0)) AS DECIMAL(18,2)) AS balance_due,
         COALESCE(l.n, 0) > 0 AND GREATEST(0, t.total - COALESCE(l.dep, 0)) <= 0.01
           AND (l.last_amount > 0 OR COALESCE(l.dep, 0) > 0) AS paid_in_full
  FROM totals t LEFT JOIN led l ON l.order_id = t.order_id
)
SELECT order_id, total, deposit_paid, balance_due, COALESCE(paid_in_full, false) AS paid_in_full,
       CASE WHEN COALESCE(paid_in_full, false) THEN 'paid' WHEN deposit_paid > 0 THEN 'partial' ELSE 'due' END AS payment_status
FROM settled
