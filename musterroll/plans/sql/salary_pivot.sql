WITH sexes AS (
    SELECT DISTINCT ON (person_id) person_id AS employee_id, sex
    FROM per_all_people_f
    WHERE DATE '2025-01-15' BETWEEN effective_start_date AND effective_end_date
    ORDER BY person_id, effective_start_date DESC, last_update_date DESC
)
SELECT name AS department_name, count(*) AS employee_count, avg(salary) AS mean_salary,
       rank() OVER (ORDER BY ((200 * sum(salary))::HUGEINT // count(*) + sign(sum(salary))) // 2 DESC) AS salary_rank,
       avg(salary) FILTER (sex = 'F') AS mean_salary_f,
       avg(salary) FILTER (sex = 'M') AS mean_salary_m,
       avg(salary) FILTER (sex = 'X') AS mean_salary_x
FROM employees JOIN hr_departments ON organization_id = department_id LEFT JOIN sexes USING (employee_id)
WHERE salary IS NOT NULL AND name IS NOT NULL
GROUP BY name
