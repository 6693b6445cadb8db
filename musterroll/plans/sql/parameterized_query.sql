-- uses: real_dates
SELECT unique_id, employee_number, first_name, last_name, age
FROM workers JOIN real_dates ON text = birth_date
WHERE age > 25 AND unique_id IN (SELECT worker_unique_id FROM assignments WHERE department_id = 'DEP100')
