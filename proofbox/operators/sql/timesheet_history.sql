-- Each employee's 50 newest shifts with floored whole-second hours and totals over them.
WITH ts AS (
  SELECT t.*, e.hourly_rate FROM timesheets t JOIN employees e ON e.id = t.employee_id
), r AS (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY employee_id ORDER BY clock_in DESC, id DESC) AS rnk,
         CASE WHEN clock_out IS NULL THEN NULL
              ELSE GREATEST(0, (epoch_us(clock_out) // 1000000 - epoch_us(clock_in) // 1000000)
                               - COALESCE(break_mins, 0) * 60) END AS secs
  FROM ts
), k AS (
  SELECT *, SUM(COALESCE(secs, 0)) OVER (PARTITION BY employee_id) AS tot FROM r WHERE rnk <= 50
), h AS (
  SELECT *, CAST((tot * 100 + 1800) // 3600 AS DECIMAL(18,0)) * 0.01 AS total_hours FROM k
)
SELECT id AS timesheet_id, employee_id, CAST(rnk AS INTEGER) AS rank, clock_in, clock_out,
       secs / 3600.0 AS hours, CAST(total_hours AS DECIMAL(18,2)) AS total_hours,
       CAST(ROUND(total_hours * COALESCE(hourly_rate, 0), 2) AS DECIMAL(18,2)) AS gross_pay
FROM h
