-- uses: real_dates
SELECT unique_id, row_number() OVER (ORDER BY last_name, first_name, unique_id) AS row_position,
       first_name, last_name, employee_number, day AS birth_date, nationality
FROM workers LEFT JOIN real_dates ON text = workers.birth_date
