-- uses: birth_verdicts
SELECT person_id, effective_start_date, employee_number, date_of_birth, status AS dob_validation_status,
       CASE status WHEN 'INVALID' THEN 'Invalid date format or value'
                   WHEN 'FUTURE' THEN 'Date of birth is in the future'
                   WHEN 'WARNING' THEN 'Employee appears to be under minimum working age'
                   WHEN 'CENTURY_ERROR' THEN 'Possible wrong century'
                   WHEN 'IMPLAUSIBLE' THEN 'Implausible age (over 110 years old)'
                   WHEN 'SENIOR' THEN 'Employee is over retirement age'
                   WHEN 'CROSS_ERROR' THEN 'Hire date before birth date'
                   WHEN 'CROSS_WARNING' THEN 'Hired below minimum working age' END AS dob_validation_message,
       CASE WHEN status = 'CENTURY_ERROR' THEN (date_of_birth + INTERVAL 100 YEAR)::DATE END AS adjusted_date_of_birth,
       CASE WHEN status = 'VALID' THEN date_sub('year', date_of_birth, today)::INTEGER END AS age_years,
       CASE WHEN age_years < 20 THEN 'Under 20' ELSE (age_years // 10) || '0-' || (age_years // 10) || '9' END
           AS age_group
FROM birth_verdicts
WHERE today = DATE '2025-01-15'
