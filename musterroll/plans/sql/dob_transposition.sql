-- uses: real_dates
WITH unreadable AS (
    SELECT unique_id, employee_number, birth_date,
           CASE WHEN regexp_full_match(birth_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                 AND birth_date[1:4] BETWEEN '1900' AND '2025' AND birth_date[6:7] > '12'
                THEN try_strptime(birth_date, '%Y-%d-%m')::DATE END AS swapped
    FROM workers ANTI JOIN real_dates ON text = birth_date
    WHERE birth_date NOT IN ('', 'None')
)
SELECT unique_id, employee_number, birth_date, if(swapped IS NULL, 'INVALID', 'TRANSPOSED') AS dob_validation_status,
       swapped AS adjusted_date_of_birth
FROM unreadable
