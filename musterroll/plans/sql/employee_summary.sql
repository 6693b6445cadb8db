WITH named AS (
    SELECT *, nullif(concat_ws(' ', nullif(first_name, ''), nullif(last_name, '')), '') AS full_name FROM employees
)
SELECT employee_id, full_name, email, phone_number, hire_date, job_title, name AS department_name, salary,
       commission_pct, (SELECT full_name FROM named WHERE employee_id = staff.manager_id) AS manager_name
FROM named staff LEFT JOIN per_jobs USING (job_id) LEFT JOIN hr_departments ON organization_id = department_id
