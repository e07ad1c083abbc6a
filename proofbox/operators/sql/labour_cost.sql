-- Month-to-date (from 2025-06-01) hours and cost per active employee, short shifts negative.
WITH per AS (
  SELECT employee_id,
         SUM(epoch_us(clock_out) - epoch_us(clock_in) - CAST(COALESCE(break_mins, 0) AS BIGINT) * 60000000) AS us
  FROM timesheets
  WHERE clock_in >= TIMESTAMPTZ '2025-06-01 00:00:00+00' AND clock_out IS NOT NULL
  GROUP BY 1
), e AS (
  SELECT e.id AS employee_id, e.name, e.hourly_rate,
         CAST(COALESCE(ROUND(CAST(p.us AS DECIMAL(38,0)) / 3600000000, 2), 0) AS DECIMAL(18,2)) AS hours
  FROM employees e LEFT JOIN per p ON p.employee_id = e.id WHERE e.active
)
SELECT CAST(ROW_NUMBER() OVER (ORDER BY hours DESC, name, employee_id) AS INTEGER) AS rank,
       employee_id, name, hours, CAST(ROUND(hours * COALESCE(hourly_rate, 0), 2) AS DECIMAL(18,2)) AS cost
FROM e
