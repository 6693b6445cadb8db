-- Each employee's commission, salary and days of service, one row for each that is filled.
SELECT *
FROM (SELECT employee_id, commission_pct::DOUBLE AS commission_pct, salary::DOUBLE AS salary,
             (DATE '2025-01-15' - hire_date)::DOUBLE AS service_days
      FROM employees)
UNPIVOT (figure FOR column_name IN (commission_pct, salary, service_days))
