-- Expenses of June 2025 with supplier names and the month's total.
WITH ex AS (
  SELECT * FROM spending WHERE record = 'expenses' AND date >= DATE '2025-06-01' AND date < DATE '2025-07-01'
)
SELECT DATE '2025-06-01' AS month, ex.id, ex.date, ex.category, ex.description, ex.amount, ex.supplier_id,
       s.name AS supplier_name, (SELECT CAST(SUM(amount) AS DECIMAL(18,2)) FROM ex) AS month_total
FROM ex LEFT JOIN suppliers s ON s.id = ex.supplier_id
