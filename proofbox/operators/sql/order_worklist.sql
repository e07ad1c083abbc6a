-- The five front-desk work lists on 2025-06-30.
WITH o AS (SELECT id, order_number, status, pickup_date, pickup_time, created FROM bake_orders),
v AS (
  SELECT 'recent' AS view, ROW_NUMBER() OVER (ORDER BY created DESC NULLS LAST, id DESC) AS rank, * FROM o
  UNION ALL
  SELECT 'upcoming', ROW_NUMBER() OVER (ORDER BY pickup_date NULLS LAST, pickup_time NULLS LAST, id), * FROM o
  WHERE status NOT IN ('delivered', 'cancelled') AND pickup_date >= DATE '2025-06-30'
  UNION ALL
  SELECT 'today', ROW_NUMBER() OVER (ORDER BY pickup_time NULLS LAST, id), * FROM o
  WHERE CAST(created AS DATE) = DATE '2025-06-30' OR pickup_date = DATE '2025-06-30'
  UNION ALL
  SELECT 'pending', ROW_NUMBER() OVER (ORDER BY created DESC NULLS LAST, id DESC), * FROM o WHERE status = 'pending'
  UNION ALL
  SELECT 'ready', ROW_NUMBER() OVER (ORDER BY pickup_date NULLS LAST, pickup_time NULLS LAST, id), * FROM o WHERE status = 'ready'
)
SELECT view, CAST(rank AS INTEGER) AS rank, id, order_number, status, pickup_date, pickup_time, created FROM v
WHERE (view = 'recent' AND rank <= 8) OR (view = 'upcoming' AND rank <= 6) OR (view = 'pending' AND rank <= 10)
   OR view IN ('today', 'ready')
