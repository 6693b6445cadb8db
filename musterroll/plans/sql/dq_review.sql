-- uses: reviewed_versions, name_validation, email_validation, dob_validation, nino_validation, address_assessment
WITH types AS (
    SELECT person_id, count(DISTINCT user_person_type) AS person_type_count,
           string_agg(DISTINCT user_person_type, ', ' ORDER BY user_person_type) AS person_types
    FROM per_person_type_usages_f
    WHERE DATE '2025-01-15' BETWEEN effective_start_date AND effective_end_date AND user_person_type IS NOT NULL
    GROUP BY person_id
), masked AS (
    SELECT person_id, employee_number,
           [nullif(name[1] || repeat('*', length(name) - 1), '')
               FOR name IN [first_name, middle_names, last_name, known_as]] AS masks
    FROM reviewed_versions
), flagged AS (
    SELECT person_id, employee_number, masks[1] AS masked_first_name, masks[2] AS masked_middle_name,
           masks[3] AS masked_last_name, masks[4] AS masked_known_as, person_type_count, person_types,
           if(person_id IN (SELECT person_id FROM name_validation WHERE has_name_inconsistency = 'Y'), 'Y', 'N')
               AS has_name_issues,
           if(person_id IN (SELECT person_id FROM name_validation WHERE has_missing_required = 'Y'), 'Y', 'N')
               AS has_missing_name,
           if(person_id IN (SELECT person_id FROM email_validation
                            WHERE email_validation_status IN ('INVALID', 'DUPLICATE')), 'Y', 'N') AS has_email_issues,
           if(person_id IN (SELECT person_id FROM dob_validation
                            WHERE dob_validation_status NOT IN ('VALID', 'SENIOR')), 'Y', 'N') AS has_dob_issues,
           if(person_id IN (SELECT person_id FROM nino_validation WHERE nino_validation_status <> 'VALID'), 'Y', 'N')
               AS has_nino_issues,
           if(person_id IN (SELECT person_id FROM address_assessment
                            WHERE postal_code_status = 'Invalid' OR missing_house_number = 'Yes'), 'Y', 'N')
               AS has_address_issues
    FROM masked JOIN types USING (person_id)
)
SELECT *,
       CASE 'Y' WHEN has_name_issues THEN 'Name' WHEN has_missing_name THEN 'Name' WHEN has_email_issues THEN 'Email'
                WHEN has_dob_issues THEN 'DOB' WHEN has_nino_issues THEN 'NINO' WHEN has_address_issues THEN 'Address'
       END || ' issues detected' AS validation_comments,
       DATE '2025-01-15' AS creation_date
FROM flagged
