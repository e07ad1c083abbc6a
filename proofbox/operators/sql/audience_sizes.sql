-- Members per overlapping segment at 2025-06-30.
WITH oc AS (SELECT customer_id, COUNT(*) AS n FROM bake_orders WHERE customer_id IS NOT NULL GROUP BY 1),
m AS (
  SELECT COALESCE(month(c.birthday) = 6, false) AS birthday,
         COALESCE(CAST(m.joined_at AS DATE) >= DATE '2025-05-31', false) AS new,
         COALESCE(oc.n >= 2, false) AS top_customers,
         COALESCE(length(regexp_replace(c.email, '^\s+|\s+$', '', 'g')) > 0, false) AS has_email
  FROM loyalty_members m JOIN customers c ON c.id = m.customer_id LEFT JOIN oc ON oc.customer_id = m.customer_id
)
SELECT 'all' AS segment, CAST(COUNT(*) AS BIGINT) AS members FROM m
UNION ALL SELECT 'birthday', CAST(COUNT(*) FILTER (WHERE birthday) AS BIGINT) FROM m
UNION ALL SELECT 'new', CAST(COUNT(*) FILTER (WHERE new) AS BIGINT) FROM m
UNION ALL SELECT 'top_customers', CAST(COUNT(*) FILTER (WHERE top_customers) AS BIGINT) FROM m
UNION ALL SELECT 'has_email', CAST(COUNT(*) FILTER (WHERE has_email) AS BIGINT) FROM m
