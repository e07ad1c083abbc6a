-- One receipt message per kept payment on an order with an email, with totals up to that receipt.
WITH known AS (
  SELECT r.* FROM receipts r WHERE r.order_id IN (SELECT id FROM bake_orders) AND r.amount <> 0
), flagged AS (
  SELECT known.*, trim(COALESCE(payment_ref, '')) = '' AS blank,
         MIN(id) OVER (PARTITION BY CASE WHEN trim(COALESCE(payment_ref, '')) = '' THEN NULL ELSE payment_ref END) AS kept_id
  FROM known
), kept AS (
  SELECT * FROM flagged WHERE blank OR id = kept_id
), run AS (
  SELECT id, order_id, amount,
         CAST(SUM(CASE WHEN amount > 0 THEN amount ELSE 0 END) OVER (PARTITION BY order_id ORDER BY id ROWS UNBOUNDED PRECEDING) AS DECIMAL(18,2)) AS paid_so_far,
         CAST(SUM(CASE WHEN amount < 0 THEN -amount ELSE 0 END) OVER (PARTITION BY order_id ORDER BY id ROWS UNBOUNDED PRECEDING) AS DECIMAL(18,2)) AS refunded_so_far
  FROM kept
), lsum AS (
  SELECT order_id, SUM(COALESCE(quantity, 0) * unit_price) AS s FROM order_items GROUP BY 1
), tot AS (
  SELECT o.id AS order_id, lower(regexp_replace(o.customer_email, '^\s+|\s+$', '', 'g')) AS email,
         CAST(COALESCE(l.s, 0) AS DECIMAL(18,2)) AS subtotal,
         CAST(CAST(COALESCE(l.s, 0) AS DECIMAL(18,2)) + CAST(ROUND(CAST(COALESCE(l.s, 0) AS DECIMAL(18,2)) * 0.07, 2) AS DECIMAL(18,2))
              - CAST(COALESCE(o.discount, 0) AS DECIMAL(18,2)) AS DECIMAL(18,2)) AS total
  FROM bake_orders o LEFT JOIN lsum l ON l.order_id = o.id
)
SELECT run.id AS receipt_id, run.order_id, tot.email, run.amount, tot.subtotal, tot.total, run.paid_so_far,
       run.refunded_so_far, CAST(GREATEST(0, tot.total - run.paid_so_far + run.refunded_so_far) AS DECIMAL(18,2)) AS balance_after
FROM run JOIN tot ON tot.order_id = run.order_id
WHERE run.amount > 0 AND length(tot.email) > 0
