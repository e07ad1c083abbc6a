-- Front-page counters at 2025-06-30 18:00 UTC (today = 2025-06-30).
SELECT
  (SELECT COUNT(*) FROM bake_orders WHERE CAST(created AS DATE) = DATE '2025-06-30') AS orders_today,
  (SELECT COUNT(*) FROM bake_orders WHERE status = 'pending') AS pending_count,
  (SELECT COUNT(*) FROM bake_orders WHERE status = 'ready') AS ready_count,
  (SELECT COUNT(*) FROM bake_orders WHERE status IN ('pending', 'confirmed', 'in_production')) AS active_count,
  (SELECT COUNT(*) FROM bake_orders WHERE pickup_date = DATE '2025-06-30'
     AND status NOT IN ('delivered', 'cancelled')) AS pickups_today,
  (SELECT CAST(COALESCE(SUM(amount), 0) AS DECIMAL(18,2)) FROM receipts
     WHERE CAST(created AS DATE) = DATE '2025-06-30') AS receipts_today,
  (SELECT CAST(COALESCE(SUM(amount), 0) AS DECIMAL(18,2)) FROM receipts
     WHERE CAST(created AS DATE) BETWEEN DATE '2025-06-23' AND DATE '2025-06-30') AS receipts_week,
  (SELECT COUNT(*) FROM ingredients WHERE quantity <= reorder_level) AS low_stock_count,
  (SELECT COUNT(*) FROM timesheets WHERE clock_out IS NULL) AS open_shifts
