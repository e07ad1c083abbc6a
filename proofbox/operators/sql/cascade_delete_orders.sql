-- Rows before, removed and after when every cancelled order goes with its lines and receipts.
WITH c AS (SELECT id FROM bake_orders WHERE status = 'cancelled'),
n AS (
  SELECT 'bake_orders' AS table_name, COUNT(*) AS rows_before, COUNT(*) FILTER (WHERE id IN (SELECT id FROM c)) AS rows_removed FROM bake_orders
  UNION ALL SELECT 'order_items', COUNT(*), COUNT(*) FILTER (WHERE order_id IN (SELECT id FROM c)) FROM order_items
  UNION ALL SELECT 'receipts', COUNT(*), COUNT(*) FILTER (WHERE order_id IN (SELECT id FROM c)) FROM receipts
)
SELECT table_name, CAST(rows_before AS BIGINT) AS rows_before, CAST(rows_removed AS BIGINT) AS rows_removed,
       CAST(rows_before - rows_removed AS BIGINT) AS rows_after FROM n
