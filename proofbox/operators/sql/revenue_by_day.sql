-- Net receipts per UTC day from 2025-06-01, else order totals per pickup (or created) day.
WITH rec AS (
  SELECT CAST(created AS DATE) AS day, CAST(SUM(amount) AS DECIMAL(18,2)) AS amount, 'receipts' AS source
  FROM receipts WHERE CAST(created AS DATE) >= DATE '2025-06-01' GROUP BY 1
), mo AS (
  SELECT * FROM bake_orders
  WHERE status != 'cancelled' AND (CAST(created AS DATE) >= DATE '2025-06-01' OR pickup_date >= DATE '2025-06-01')
), lsum AS (
  SELECT order_id, SUM(COALESCE(quantity, 0) * unit_price) AS s FROM order_items GROUP BY 1
), tot AS (
  SELECT mo.id, COALESCE(mo.pickup_date, CAST(mo.created AS DATE)) AS day,
         CAST(COALESCE(l.s, 0) AS DECIMAL(18,2)) + CAST(ROUND(CAST(COALESCE(l.s, 0) AS DECIMAL(18,2)) * 0.07, 2) AS DECIMAL(18,2))
           - CAST(COALESCE(mo.discount, 0) AS DECIMAL(18,2)) AS total
  FROM mo LEFT JOIN lsum l ON l.order_id = mo.id
), ord AS (
  SELECT day, CAST(SUM(total) AS DECIMAL(18,2)) AS amount, 'orders' AS source FROM tot GROUP BY 1
), u AS (
  SELECT * FROM rec UNION ALL SELECT * FROM ord WHERE (SELECT COUNT(*) FROM rec) = 0
)
SELECT day, amount,
       CAST(CASE WHEN best <= 0 THEN 0 ELSE (CAST(amount * 100 AS BIGINT) * 100) // CAST(best * 100 AS BIGINT) END AS INTEGER) AS pct, source
FROM u, (SELECT MAX(amount) AS best FROM u) b
