SELECT person_id, employee_number, date_of_birth AS original_dob,
       (date_of_birth + INTERVAL 100 YEAR)::DATE AS suggested_dob, 'Possible wrong century' AS dob_validation_message,
       date_sub('year', date_of_birth, DATE '2025-01-15')::INTEGER AS original_age, original_age - 100 AS adjusted_age
FROM per_all_people_f
WHERE date_of_birth BETWEEN DATE '1900-01-01' AND DATE '1907-01-15'
