-- Receipts a clean ledger leaves out, with the first check each fails.
WITH k AS (
  SELECT r.*, r.order_id IN (SELECT id FROM bake_orders) AS known FROM receipts r
), f AS (
  SELECT k.*, MIN(id) OVER (PARTITION BY CASE WHEN known AND amount <> 0 AND trim(COALESCE(payment_ref, '')) <> ''
                                         THEN payment_ref END) AS kept_id
  FROM k
)
SELECT id, order_id, amount, method, payment_ref, notes, created,
       CASE WHEN NOT known THEN 'unknown_order' WHEN amount = 0 THEN 'zero_amount' ELSE 'duplicate_ref' END AS reason
FROM f
WHERE NOT known OR amount = 0
   OR (trim(COALESCE(payment_ref, '')) <> '' AND id <> kept_id)
