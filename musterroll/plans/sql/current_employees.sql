SELECT *
FROM per_all_people_f
WHERE current_employee_flag = 'Y' AND DATE '2025-01-15' BETWEEN effective_start_date AND effective_end_date
