-- June 2025 report in long form: top items, revenue by day, labour, expenses, and profit and loss.
WITH ti_m AS (
  SELECT i.name, SUM(i.quantity) AS quantity, CAST(SUM(i.quantity * i.unit_price) AS DECIMAL(18,2)) AS revenue
  FROM order_items i JOIN bake_orders o ON o.id = i.order_id
  WHERE o.status != 'cancelled' AND (CAST(o.created AS DATE) >= DATE '2025-06-01' OR o.pickup_date >= DATE '2025-06-01')
  GROUP BY i.name
), ti_a AS (
  SELECT name, SUM(quantity) AS quantity, CAST(SUM(quantity * unit_price) AS DECIMAL(18,2)) AS revenue
  FROM order_items GROUP BY name
), ti_u AS (
  SELECT * FROM ti_m UNION ALL SELECT * FROM ti_a WHERE (SELECT COUNT(*) FROM ti_m) = 0
), ti_r AS (
  SELECT CAST(ROW_NUMBER() OVER (ORDER BY revenue DESC NULLS LAST, name) AS INTEGER) AS rank, * FROM ti_u
), ti AS (
  SELECT rank, name, CAST(quantity AS BIGINT) AS quantity, revenue,
         CAST(CASE WHEN lead <= 0 THEN 0 ELSE LEAST(100, (CAST(revenue * 100 AS BIGINT) * 100) // CAST(lead * 100 AS BIGINT)) END AS INTEGER) AS pct
  FROM ti_r, (SELECT revenue AS lead FROM ti_r WHERE rank = 1) l WHERE rank <= 10
), lsum AS (
  SELECT order_id, SUM(COALESCE(quantity, 0) * unit_price) AS s FROM order_items GROUP BY 1
), rd_rec AS (
  SELECT CAST(created AS DATE) AS day, CAST(SUM(amount) AS DECIMAL(18,2)) AS amount, 'receipts' AS source
  FROM receipts WHERE CAST(created AS DATE) >= DATE '2025-06-01' GROUP BY 1
), rd_tot AS (
  SELECT COALESCE(o.pickup_date, CAST(o.created AS DATE)) AS day,
         CAST(COALESCE(l.s, 0) AS DECIMAL(18,2)) + CAST(ROUND(CAST(COALESCE(l.s, 0) AS DECIMAL(18,2)) * 0.07, 2) AS DECIMAL(18,2))
           - CAST(COALESCE(o.discount, 0) AS DECIMAL(18,2)) AS total
  FROM bake_orders o LEFT JOIN lsum l ON l.order_id = o.id
  WHERE o.status != 'cancelled' AND (CAST(o.created AS DATE) >= DATE '2025-06-01' OR o.pickup_date >= DATE '2025-06-01')
), rd_u AS (
  SELECT * FROM rd_rec
  UNION ALL SELECT day, CAST(SUM(total) AS DECIMAL(18,2)), 'orders' FROM rd_tot
  WHERE (SELECT COUNT(*) FROM rd_rec) = 0 GROUP BY day
), rd AS (
  SELECT day, amount, CAST(CASE WHEN best <= 0 THEN 0 ELSE (CAST(amount * 100 AS BIGINT) * 100) // CAST(best * 100 AS BIGINT) END AS INTEGER) AS pct, source
  FROM rd_u, (SELECT MAX(amount) AS best FROM rd_u) b
), per AS (
  SELECT employee_id,
         SUM(epoch_us(clock_out) - epoch_us(clock_in) - CAST(COALESCE(break_mins, 0) AS BIGINT) * 60000000) AS us
  FROM timesheets WHERE clock_in >= TIMESTAMPTZ '2025-06-01 00:00:00+00' AND clock_out IS NOT NULL GROUP BY 1
), lab_e AS (
  SELECT e.id AS employee_id, e.name, e.hourly_rate,
         CAST(COALESCE(ROUND(CAST(p.us AS DECIMAL(38,0)) / 3600000000, 2), 0) AS DECIMAL(18,2)) AS hours
  FROM employees e LEFT JOIN per p ON p.employee_id = e.id WHERE e.active
), lab AS (
  SELECT CAST(ROW_NUMBER() OVER (ORDER BY hours DESC, name, employee_id) AS INTEGER) AS rank, name, hours,
         CAST(ROUND(hours * COALESCE(hourly_rate, 0), 2) AS DECIMAL(18,2)) AS cost
  FROM lab_e
), net AS (
  SELECT CAST(COALESCE(SUM(amount), 0) AS DECIMAL(18,2)) AS net_receipts FROM receipts
  WHERE created >= TIMESTAMPTZ '2025-06-01 00:00:00+00'
), booked AS (
  SELECT CAST(COALESCE(SUM(CAST(COALESCE(l.s, 0) AS DECIMAL(18,2))
           + CAST(ROUND(CAST(COALESCE(l.s, 0) AS DECIMAL(18,2)) * 0.07, 2) AS DECIMAL(18,2))
           - CAST(COALESCE(o.discount, 0) AS DECIMAL(18,2))), 0) AS DECIMAL(18,2)) AS order_totals
  FROM bake_orders o LEFT JOIN lsum l ON l.order_id = o.id
  WHERE o.status NOT IN ('cancelled', 'pending')
    AND (o.created >= TIMESTAMPTZ '2025-06-01 00:00:00+00' OR o.pickup_date >= DATE '2025-06-01')
), cnt AS (
  SELECT COUNT(*) AS order_count FROM bake_orders
  WHERE status != 'cancelled' AND (created >= TIMESTAMPTZ '2025-06-01 00:00:00+00' OR pickup_date >= DATE '2025-06-01')
), ex AS (
  SELECT category, CAST(SUM(amount) AS DECIMAL(18,2)) AS total, COUNT(*) AS expenses
  FROM spending WHERE record = 'expenses' AND date >= DATE '2025-06-01' GROUP BY category
), pl AS (
  SELECT CASE WHEN net.net_receipts = 0 THEN booked.order_totals ELSE net.net_receipts END AS revenue,
         CASE WHEN net.net_receipts = 0 THEN 'orders' ELSE 'receipts' END AS revenue_source,
         cnt.order_count, (SELECT CAST(COALESCE(SUM(cost), 0) AS DECIMAL(18,2)) FROM lab) AS labour_cost,
         (SELECT CAST(COALESCE(SUM(total), 0) AS DECIMAL(18,2)) FROM ex) AS expenses
  FROM net, booked, cnt
)
SELECT 'top_items' AS section, rank, name AS label, CAST(NULL AS DATE) AS day, quantity,
       CAST(NULL AS DECIMAL(18,2)) AS hours, revenue AS amount, pct, CAST(NULL AS VARCHAR) AS note FROM ti
UNION ALL SELECT 'revenue_by_day', NULL, NULL, day, NULL, NULL, amount, pct, source FROM rd
UNION ALL SELECT 'labour', rank, name, NULL, NULL, hours, cost, NULL, NULL FROM lab
UNION ALL SELECT 'expenses', CAST(ROW_NUMBER() OVER (ORDER BY total DESC NULLS LAST, category NULLS LAST) AS INTEGER) AS rank, category, NULL, expenses, NULL, total,
       CAST(CASE WHEN best <= 0 THEN 0 ELSE (CAST(total * 100 AS BIGINT) * 100) // CAST(best * 100 AS BIGINT) END AS INTEGER) AS pct, NULL
  FROM ex, (SELECT MAX(total) AS best FROM ex)
UNION ALL SELECT 'profit_and_loss', 1, 'revenue', NULL, NULL, NULL, revenue, NULL, revenue_source FROM pl
UNION ALL SELECT 'profit_and_loss', 2, 'order_count', NULL, order_count, NULL, NULL, NULL, NULL FROM pl
UNION ALL SELECT 'profit_and_loss', 3, 'average_order', NULL, NULL, NULL,
       CAST(CASE WHEN order_count > 0 THEN ROUND(CAST(revenue AS DECIMAL(38,10)) / order_count, 2) ELSE 0 END AS DECIMAL(18,2)), NULL, NULL FROM pl
UNION ALL SELECT 'profit_and_loss', 4, 'expenses', NULL, NULL, NULL, expenses, NULL, NULL FROM pl
UNION ALL SELECT 'profit_and_loss', 5, 'labour_cost', NULL, NULL, NULL, labour_cost, NULL, NULL FROM pl
UNION ALL SELECT 'profit_and_loss', 6, 'profit', NULL, NULL, NULL, CAST(revenue - expenses - labour_cost AS DECIMAL(18,2)), NULL, NULL FROM pl
