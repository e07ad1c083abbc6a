-- Payment references held by two or more receipts.
WITH r AS (SELECT * FROM receipts WHERE trim(COALESCE(payment_ref, '')) <> ''),
g AS (
  SELECT payment_ref, COUNT(*) AS copies, MIN(id) AS kept_id,
         list_sort(list(id)) AS ids, SUM(amount) AS total_amount, arg_min(amount, id) AS kept_amount,
         list_sort(list(DISTINCT order_id)) AS order_ids
  FROM r GROUP BY 1 HAVING COUNT(*) >= 2
)
SELECT payment_ref, copies, kept_id, ids[2:] AS repeat_ids,
       CAST(total_amount - kept_amount AS DECIMAL(18,2)) AS repeated_amount, order_ids
FROM g
