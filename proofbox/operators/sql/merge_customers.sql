-- Customers after records with one email are merged, with their orders and the membership that is kept.
WITH keyed AS (
  SELECT *, NULLIF(lower(regexp_replace(email, '^\s+|\s+$', '', 'g')), '') AS e FROM customers
), c AS (
  SELECT *, CASE WHEN e IS NULL THEN id ELSE MIN(id) OVER (PARTITION BY e) END AS kept_id FROM keyed
)
SELECT kept_id AS customer_id, COUNT(*) AS records,
       arg_min(phone, id) FILTER (regexp_replace(phone, '^\s+|\s+$', '', 'g') <> '') AS phone,
       arg_min(birthday, id) FILTER (birthday IS NOT NULL) AS birthday,
       (SELECT COUNT(*) FROM bake_orders o JOIN c d ON d.id = o.customer_id WHERE d.kept_id = c.kept_id) AS order_count,
       (SELECT MIN(m.id) FROM loyalty_members m JOIN c d ON d.id = m.customer_id WHERE d.kept_id = c.kept_id) AS membership_id
FROM c GROUP BY kept_id
