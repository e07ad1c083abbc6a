-- Payroll for the Monday-Sunday week containing 2025-06-29 (2025-06-23 to 2025-06-29).
WITH s AS (
  SELECT employee_id, clock_out, approved,
         CASE WHEN clock_out IS NULL THEN 0
              ELSE (GREATEST(0, (epoch_us(clock_out) // 1000000 - epoch_us(clock_in) // 1000000)
                                - COALESCE(break_mins, 0) * 60) * 100 + 1800) // 3600 END AS h100
  FROM timesheets
  WHERE CAST(clock_in AS DATE) BETWEEN DATE '2025-06-23' AND DATE '2025-06-29'
), per AS (
  SELECT employee_id, SUM(h100) AS h100, COUNT(*) AS n, COUNT(*) FILTER (WHERE clock_out IS NULL) AS o,
         bool_and(COALESCE(approved, false)) AS ok
  FROM s GROUP BY 1
), e AS (
  SELECT e.id AS employee_id, e.name, e.hourly_rate,
         CAST(CAST(COALESCE(p.h100, 0) AS DECIMAL(18,0)) * 0.01 AS DECIMAL(18,2)) AS hours,
         CAST(COALESCE(p.n, 0) AS BIGINT) AS shift_count, CAST(COALESCE(p.o, 0) AS BIGINT) AS open_count,
         COALESCE(p.n, 0) > 0 AND COALESCE(p.ok, false) AS all_approved
  FROM employees e LEFT JOIN per p ON p.employee_id = e.id WHERE e.active
)
SELECT CAST(ROW_NUMBER() OVER (ORDER BY hours DESC, name, employee_id) AS INTEGER) AS rank,
       employee_id, name, hourly_rate, hours,
       CAST(ROUND(hours * COALESCE(hourly_rate, 0), 2) AS DECIMAL(18,2)) AS gross,
       shift_count, open_count, all_approved
FROM e
