-- Members newest first with customer fields, order count and birthday in June.
WITH oc AS (SELECT customer_id, COUNT(*) AS n FROM bake_orders WHERE customer_id IS NOT NULL GROUP BY 1)
SELECT CAST(ROW_NUMBER() OVER (ORDER BY m.joined_at DESC NULLS LAST, m.id DESC) AS INTEGER) AS rank,
       m.id AS member_id, m.customer_id, m.joined_at, m.tier, m.points, c.name, c.email, c.phone, c.birthday,
       CAST(COALESCE(oc.n, 0) AS BIGINT) AS order_count,
       COALESCE(month(c.birthday) = 6, false) AS birthday_this_month
FROM loyalty_members m JOIN customers c ON c.id = m.customer_id LEFT JOIN oc ON oc.customer_id = m.customer_id
