-- uses: real_dates, unexpired_ends
SELECT workers.unique_id, first_name, last_name, employee_number, day AS birth_date, nationality, sex, marital_status,
       address_line1, city, state, country, contact_type, contact_value, assignment_number, position_id, department_id
FROM (FROM addresses SEMI JOIN unexpired_ends USING (effective_to))
JOIN (FROM communications SEMI JOIN unexpired_ends USING (effective_to)) USING (worker_unique_id)
JOIN (FROM assignments SEMI JOIN unexpired_ends USING (effective_to)) USING (worker_unique_id)
JOIN workers ON workers.unique_id = worker_unique_id
LEFT JOIN real_dates ON text = workers.birth_date
