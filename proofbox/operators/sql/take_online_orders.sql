-- Online orders of the inbox with their number, customer and amounts.
WITH req AS (
  SELECT id, COALESCE(created, TIMESTAMPTZ '2025-06-30 18:00:00+00') AS created,
         NULLIF(lower(regexp_replace(email, '^\s+|\s+$', '', 'g')), '') AS email
  FROM inbox WHERE record = 'order_requests' AND type = 'online' AND length(trim(name)) > 0 AND pickup_date IS NOT NULL
), dated AS (
  SELECT *, strftime(created AT TIME ZONE 'UTC', '%y%m%d') AS day FROM req
), taken AS (
  SELECT regexp_extract(order_number, '^CK-(\d{6})-(\d+)$', 1) AS day,
         MAX(CAST(regexp_extract(order_number, '^CK-(\d{6})-(\d+)$', 2) AS BIGINT)) AS last
  FROM bake_orders WHERE regexp_matches(order_number, '^CK-(\d{6})-(\d+)$') GROUP BY 1
), numbered AS (
  SELECT id, email, created, 'CK-' || day || '-' || (COALESCE(last, 0) + ROW_NUMBER() OVER (PARTITION BY day ORDER BY created, id)) AS order_number
  FROM dated LEFT JOIN taken USING (day)
), known AS (
  SELECT lower(regexp_replace(email, '^\s+|\s+$', '', 'g')) AS email, MIN(id) AS customer_id FROM customers GROUP BY 1
), added AS (
  SELECT email, (SELECT MAX(id) FROM customers) + ROW_NUMBER() OVER (ORDER BY MIN((created, id))) AS customer_id
  FROM numbered WHERE email IS NOT NULL AND email NOT IN (SELECT email FROM known WHERE email IS NOT NULL) GROUP BY email
), people AS (
  SELECT * FROM known UNION ALL SELECT * FROM added
), listed AS (
  SELECT id, kind, name, price, COALESCE(saved, false) AS saved FROM shop_lists WHERE record = 'price_list'
), prices AS (
  SELECT kind, name, arg_max(price, id) AS price FROM listed l
  WHERE saved = EXISTS (SELECT 1 FROM listed s WHERE s.saved AND s.kind = l.kind) GROUP BY kind, name
), carts AS (
  SELECT * FROM inbox WHERE record = 'carts' AND request_id IN (SELECT id FROM req)
), priced AS (
  SELECT request_id, COALESCE((SELECT price FROM prices WHERE kind = 'size' AND name = size), 0)
         + COALESCE((SELECT SUM(price) FROM unnest(addons) a(item) JOIN prices ON kind = 'addon' AND name = a.item), 0) AS amount
  FROM carts
  UNION ALL
  SELECT request_id, price * COALESCE(item.quantity, 1) FROM (
    SELECT request_id, 'drink' AS kind, unnest(drinks) AS item FROM carts
    UNION ALL SELECT request_id, 'treat', unnest(treats) FROM carts) x
  JOIN prices p ON p.kind = x.kind AND p.name = x.item.name WHERE price * COALESCE(item.quantity, 1) > 0
), sums AS (
  SELECT request_id, COUNT(*) AS n, SUM(amount) AS amount FROM priced GROUP BY 1
)
SELECT n.id AS request_id, order_number, p.customer_id, COALESCE(s.n, 0) AS line_count,
       CAST(COALESCE(amount, 0) AS DECIMAL(18,2)) AS subtotal,
       CAST(round(COALESCE(amount, 0) * 0.07, 2) AS DECIMAL(18,2)) AS tax,
       CAST(COALESCE(amount, 0) + round(COALESCE(amount, 0) * 0.07, 2) AS DECIMAL(18,2)) AS total
FROM numbered n LEFT JOIN people p ON p.email = n.email LEFT JOIN sums s ON s.request_id = n.id
