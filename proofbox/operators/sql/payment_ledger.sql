-- Kept ledger rows: known order, non-zero amount, lowest id per non-blank payment reference.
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
)
SELECT * FROM ledger
