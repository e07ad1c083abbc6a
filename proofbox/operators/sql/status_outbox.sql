-- Customer and operations messages for the status log.
WITH ev AS (
  SELECT DISTINCT id AS event_id, order_id, status, created AS ts FROM status_events
), j AS (
  SELECT ev.*, o.order_number, o.customer_name,
         NULLIF(lower(regexp_replace(o.customer_email, '^\s+|\s+$', '', 'g')), '') AS email
  FROM ev JOIN bake_orders o ON o.id = ev.order_id
  WHERE ev.status IN ('pending', 'confirmed', 'in_production', 'ready', 'delivered', 'cancelled')
)
SELECT event_id, order_id, 'customer' AS channel, email AS recipient,
       CASE status WHEN 'confirmed' THEN 'The bakery has accepted your order'
                   WHEN 'in_production' THEN 'The bakery has started work on your order'
                   ELSE 'Your order at The bakery can be collected' END AS subject, status, ts
FROM j WHERE status IN ('confirmed', 'in_production', 'ready') AND email IS NOT NULL
UNION ALL
SELECT event_id, order_id, 'operations', NULL,
       concat_ws(' ', 'Now', status, '-', order_number, 'for', customer_name), status, ts
FROM j WHERE status IN ('ready', 'delivered')
