-- The flags of every reviewed person on each of the 365 days up to today, each day judged by itself.
-- uses: name_stages, nino_stages, nino_verdicts, email_validation, address_tests
WITH days AS (
    SELECT DATE '2025-01-15' - back::INTEGER AS today FROM range(365) AS days (back)
), versions AS (
    FROM name_stages JOIN days ON today BETWEEN effective_start_date AND effective_end_date
), reviewed AS (
    SELECT today, person_id FROM versions WHERE current_employee_flag = 'Y'
    INTERSECT
    SELECT today, person_id
    FROM per_person_type_usages_f JOIN days ON today BETWEEN effective_start_date AND effective_end_date
    WHERE user_person_type IS NOT NULL
), faults (today, person_id, fault) AS (
    SELECT today, person_id, 'name' FROM versions
    WHERE cased_known_as IS NOT NULL
      AND lower(cased_known_as) IS DISTINCT FROM lower(spaced_first_name)
      AND lower(cased_known_as) IS DISTINCT FROM lower(spaced_first_name[1] || clean_last_name)
    UNION
    SELECT today, person_id, 'email'
    FROM email_validation JOIN days ON today BETWEEN coalesce(date_from, today) AND coalesce(date_to, today)
    QUALIFY is_valid_format = 'N'
         OR email_address IS NOT NULL AND count(DISTINCT person_id) OVER (PARTITION BY today, email_address) > 1
    UNION
    SELECT today, person_id, 'dob' FROM versions
    WHERE year(date_of_birth) < 1900
       OR today NOT BETWEEN date_of_birth + INTERVAL 16 YEAR AND date_of_birth + INTERVAL 110 YEAR
       OR today <= date_of_birth + INTERVAL 67 YEAR AND effective_start_date < date_of_birth + INTERVAL 16 YEAR
    UNION
    SELECT today, person_id, 'nino'
    FROM nino_stages
    JOIN nino_verdicts ON number = standard_nino AND status <> 'VALID'
    JOIN days ON today BETWEEN effective_start_date AND effective_end_date
    UNION
    SELECT today, person_id, 'address'
    FROM address_tests JOIN days ON coalesce(date_from <= today, true) AND coalesce(date_to > today, true)
    WHERE bad_postcode OR house_number IS NULL
)
SELECT today, person_id,
       max(if(fault = 'name', 'Y', 'N')) AS has_name_issues,
       max(if(fault = 'email', 'Y', 'N')) AS has_email_issues,
       max(if(fault = 'dob', 'Y', 'N')) AS has_dob_issues,
       max(if(fault = 'nino', 'Y', 'N')) AS has_nino_issues,
       max(if(fault = 'address', 'Y', 'N')) AS has_address_issues,
       count(fault)::INTEGER AS total_issues
FROM reviewed LEFT JOIN faults USING (today, person_id)
GROUP BY ALL
