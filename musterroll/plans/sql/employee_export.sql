SELECT employee_id, first_name, last_name, email, phone_number, hire_date, job_title, name AS department_name,
       salary, commission_pct, first_name || ' ' || last_name AS full_name,
       (DATE '2025-01-15' - hire_date) / 365.25::DOUBLE AS years_of_service,
       (salary::DECIMAL(30, 2) * (1 + coalesce(commission_pct, 0))::DECIMAL(5, 2))::DECIMAL(24, 4)
           AS total_compensation,
       CASE WHEN salary > 90000 THEN '90K+' WHEN salary > 60000 THEN '60K-90K'
            WHEN salary > 30000 THEN '30K-60K' WHEN salary > 0 THEN '0-30K' END AS salary_range
FROM employees LEFT JOIN per_jobs USING (job_id) LEFT JOIN hr_departments ON organization_id = department_id
