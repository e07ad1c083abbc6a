-- Paid, refunded and net refundable amount per order from the kept ledger rows.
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
), agg AS (
  SELECT order_id, SUM(CASE WHEN amount > 0 THEN amount END) AS p,
         SUM(CASE WHEN amount < 0 THEN amount END) AS n, COUNT(*) AS c
  FROM ledger GROUP BY 1
)
SELECT o.id AS order_id, CAST(COALESCE(a.p, 0) AS DECIMAL(18,2)) AS paid,
       CAST(ABS(COALESCE(a.n, 0)) AS DECIMAL(18,2)) AS refunded,
       CAST(COALESCE(a.p, 0) - ABS(COALESCE(a.n, 0)) AS DECIMAL(18,2)) AS net,
       CAST(COALESCE(a.c, 0) AS BIGINT) AS receipt_count
FROM bake_orders o LEFT JOIN agg a ON a.order_id = o.id
