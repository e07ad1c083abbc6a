-- Month-to-date (from 2025-06-01) profit and loss.
WITH net AS (
  SELECT CAST(COALESCE(SUM(amount), 0) AS DECIMAL(18,2)) AS net_receipts FROM receipts
  WHERE created >= TIMESTAMPTZ '2025-06-01 00:00:00+00'
), lsum AS (
  SELECT order_id, SUM(COALESCE(quantity, 0) * unit_price) AS s FROM order_items GROUP BY 1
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
), per AS (
  SELECT employee_id,
         SUM(epoch_us(clock_out) - epoch_us(clock_in) - CAST(COALESCE(break_mins, 0) AS BIGINT) * 60000000) AS us
  FROM timesheets
  WHERE clock_in >= TIMESTAMPTZ '2025-06-01 00:00:00+00' AND clock_out IS NOT NULL
  GROUP BY 1
), lab AS (
  SELECT CAST(COALESCE(SUM(ROUND(CAST(COALESCE(ROUND(CAST(p.us AS DECIMAL(38,0)) / 3600000000, 2), 0) AS DECIMAL(18,2))
                             * COALESCE(e.hourly_rate, 0), 2)), 0) AS DECIMAL(18,2)) AS labour_cost
  FROM employees e LEFT JOIN per p ON p.employee_id = e.id WHERE e.active
), spent AS (
  SELECT CAST(COALESCE(SUM(amount), 0) AS DECIMAL(18,2)) AS expenses
  FROM spending WHERE record = 'expenses' AND date >= DATE '2025-06-01'
), r AS (
  SELECT net.net_receipts, CASE WHEN net.net_receipts = 0 THEN booked.order_totals ELSE net.net_receipts END AS revenue,
         CASE WHEN net.net_receipts = 0 THEN 'orders' ELSE 'receipts' END AS revenue_source,
         cnt.order_count, lab.labour_cost, spent.expenses
  FROM net, booked, cnt, lab, spent
)
SELECT DATE '2025-06-01' AS month_start, revenue, revenue_source, net_receipts, order_count,
       CAST(CASE WHEN order_count > 0 THEN ROUND(CAST(revenue AS DECIMAL(38,10)) / order_count, 2) ELSE 0 END AS DECIMAL(18,2)) AS average_order,
       expenses, labour_cost,
       CAST(revenue - expenses - labour_cost AS DECIMAL(18,2)) AS profit
FROM r
