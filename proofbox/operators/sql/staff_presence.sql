-- Clocked-in shifts, active staff who are out, and the active roster.
WITH o AS (
  SELECT t.id AS timesheet_id, t.employee_id, e.name, t.clock_in
  FROM timesheets t JOIN employees e ON e.id = t.employee_id WHERE t.clock_out IS NULL
), latest AS (
  SELECT employee_id, arg_max(timesheet_id, [epoch_us(clock_in), timesheet_id]) AS tid,
         MAX(clock_in) AS cin
  FROM o GROUP BY 1
)
SELECT 'in' AS list, employee_id, name, timesheet_id, clock_in AS clocked_in_at FROM o
UNION ALL
SELECT 'out', e.id, e.name, NULL, NULL FROM employees e
WHERE e.active AND e.id NOT IN (SELECT employee_id FROM o)
UNION ALL
SELECT 'roster', e.id, e.name, l.tid, l.cin FROM employees e LEFT JOIN latest l ON l.employee_id = e.id
WHERE e.active
