-- uses: review_dates, name_stages, nino_stages, nino_verdicts, birth_verdicts, email_validation, address_tests
WITH reviewed AS (
    SELECT today, person_id, string_agg(DISTINCT user_person_type, ', ' ORDER BY user_person_type) AS person_types
    FROM per_all_people_f version
    JOIN per_person_type_usages_f usage USING (person_id)
    JOIN review_dates ON today BETWEEN version.effective_start_date AND version.effective_end_date
                     AND today BETWEEN usage.effective_start_date AND usage.effective_end_date
    WHERE current_employee_flag = 'Y' AND user_person_type IS NOT NULL
    GROUP BY ALL
), held AS (
    SELECT *
    FROM email_validation JOIN review_dates ON today BETWEEN coalesce(date_from, today) AND coalesce(date_to, today)
), faults (today, person_id, fault) AS (
    SELECT today, person_id, unnest([
        if(spaced_first_name || clean_last_name IS NULL, 'missing', NULL),
        if(cased_known_as IS NULL
           OR lower(cased_known_as) IN (lower(spaced_first_name), lower(spaced_first_name[1] || clean_last_name)),
           NULL, 'name')])
    FROM name_stages JOIN review_dates ON today BETWEEN effective_start_date AND effective_end_date
    UNION
    SELECT today, person_id, 'email' FROM held
    QUALIFY is_valid_format = 'N'
         OR email_address IS NOT NULL AND count(DISTINCT person_id) OVER (PARTITION BY today, email_address) > 1
    UNION
    SELECT today, person_id, 'dob' FROM birth_verdicts
    WHERE status NOT IN ('VALID', 'SENIOR') AND today BETWEEN effective_start_date AND effective_end_date
    UNION
    SELECT today, person_id, 'nino'
    FROM nino_stages
    JOIN nino_verdicts ON number = standard_nino AND status <> 'VALID'
    JOIN review_dates ON today BETWEEN effective_start_date AND effective_end_date
    UNION
    SELECT today, person_id, 'address'
    FROM address_tests JOIN review_dates ON coalesce(date_from <= today, true) AND coalesce(date_to > today, true)
    WHERE bad_postcode OR house_number IS NULL
), flagged AS (
    SELECT today AS creation_date, person_id, person_types,
           max(if(fault = 'name', 'Y', 'N')) AS has_name_issues,
           max(if(fault = 'missing', 'Y', 'N')) AS has_missing_name,
           max(if(fault = 'email', 'Y', 'N')) AS has_email_issues,
           max(if(fault = 'dob', 'Y', 'N')) AS has_dob_issues,
           max(if(fault = 'nino', 'Y', 'N')) AS has_nino_issues,
           max(if(fault = 'address', 'Y', 'N')) AS has_address_issues,
           (count(*) FILTER (fault <> 'missing'))::INTEGER AS total_issues
    FROM reviewed LEFT JOIN faults USING (today, person_id)
    GROUP BY ALL
)
SELECT * EXCLUDE total_issues,
       CASE 'Y' WHEN has_name_issues THEN 'Name' WHEN has_missing_name THEN 'Name' WHEN has_email_issues THEN 'Email'
                WHEN has_dob_issues THEN 'DOB' WHEN has_nino_issues THEN 'NINO' WHEN has_address_issues THEN 'Address'
       END || ' issues detected' AS validation_comments,
       total_issues
FROM flagged
