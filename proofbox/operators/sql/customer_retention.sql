-- Customers by the month of their first order who ordered in that and each later month.
WITH o AS (
  SELECT DISTINCT customer_id, CAST(date_trunc('month', created AT TIME ZONE 'UTC') AS DATE) AS month FROM bake_orders
  WHERE customer_id IS NOT NULL AND created IS NOT NULL AND status <> 'cancelled'
), firsts AS (
  SELECT customer_id, MIN(month) AS cohort FROM o GROUP BY 1
), sizes AS (
  SELECT cohort, COUNT(*) AS cohort_size FROM firsts GROUP BY 1
), months AS (
  SELECT cohort, cohort_size, CAST(unnest(generate_series(cohort, (SELECT MAX(month) FROM o), INTERVAL 1 MONTH)) AS DATE) AS month FROM sizes
), counts AS (
  SELECT cohort, month, COUNT(*) AS customers FROM o JOIN firsts USING (customer_id) GROUP BY ALL
)
SELECT cohort, month, cohort_size, COALESCE(customers, 0) AS customers, COALESCE(customers, 0) / cohort_size AS retention
FROM months LEFT JOIN counts USING (cohort, month)
