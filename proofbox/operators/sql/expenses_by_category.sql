-- Expenses per category over the first half of 2025, with each category's percent of the largest.
WITH per AS (
  SELECT category, CAST(SUM(amount) AS DECIMAL(18,2)) AS total, COUNT(*) AS expenses
  FROM spending WHERE record = 'expenses' AND date >= DATE '2025-01-01' AND date < DATE '2025-07-01' GROUP BY category
)
SELECT CAST(ROW_NUMBER() OVER (ORDER BY total DESC NULLS LAST, category NULLS LAST) AS INTEGER) AS rank, category, total, expenses,
       CAST(CASE WHEN best <= 0 THEN 0 ELSE (CAST(total * 100 AS BIGINT) * 100) // CAST(best * 100 AS BIGINT) END AS INTEGER) AS pct
FROM per, (SELECT MAX(total) AS best FROM per)
