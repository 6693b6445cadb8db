WITH centred AS (
    SELECT employee_id, salary, avg(ln(salary)) OVER job AS level, ln(salary) - level AS y,
           ((DATE '2025-01-15' - hire_date) - avg(DATE '2025-01-15' - hire_date) OVER job) / 365.25 AS x
    FROM employees
    WHERE salary > 0 AND hire_date IS NOT NULL AND job_id IS NOT NULL
    WINDOW job AS (PARTITION BY job_id)
)
SELECT employee_id, salary,
       exp(level + x * coalesce(sum(x * y) OVER () / nullif(sum(x * x) OVER (), 0), 0)) AS expected_salary,
       salary / expected_salary AS salary_ratio, salary_ratio > 3 OR salary_ratio < 1 / 3 AS is_outlier
FROM centred
