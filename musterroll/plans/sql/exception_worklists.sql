-- uses: name_validation, email_validation, nino_validation, dob_validation, uk_address_cleanse
-- uses: address_assessment, job_history_validation, scored_review
WITH listed (worklist, record_id, person_id, detail) AS (
    SELECT unnest([if(has_missing_required = 'Y', 'missing_name', NULL),
                   if(has_name_inconsistency = 'Y', 'inconsistent_name', NULL)]), person_id, person_id, employee_number
    FROM name_validation
    UNION ALL
    SELECT CASE email_validation_status WHEN 'INVALID' THEN 'invalid_email' WHEN 'DUPLICATE' THEN 'duplicate_email'
                WHEN 'NON_STANDARD_DOMAIN' THEN 'non_standard_domain' END, email_address_id, person_id, email_address
    FROM email_validation
    UNION ALL
    SELECT lower(nullif(nino_validation_status, 'VALID')) || '_nino', person_id, person_id, national_identifier
    FROM nino_validation
    UNION ALL
    SELECT 'hire_date_conflict', person_id, person_id, dob_validation_message
    FROM dob_validation WHERE dob_validation_status LIKE 'CROSS%'
    UNION ALL
    SELECT unnest([if(is_complete = 'N', 'incomplete_uk_address', NULL),
                   if(is_valid_uk_postcode = 'N', 'invalid_uk_postcode', NULL)]), address_id, person_id, postal_code
    FROM uk_address_cleanse
    UNION ALL
    SELECT unnest([if(missing_house_number = 'Yes', 'missing_house_number', NULL),
                   if(postal_code_status = 'Invalid', 'invalid_postcode', NULL)]), address_id, person_id, full_address
    FROM address_assessment
    UNION ALL
    SELECT unnest([if(has_valid_dates = 'N', 'invalid_assignment_dates', NULL),
                   if(is_complete = 'N', 'incomplete_assignment', NULL),
                   if(has_overlap = 'Y', 'overlapping_assignment', NULL)]),
           assignment_id, person_id, effective_start_date::VARCHAR
    FROM job_history_validation
    UNION ALL
    SELECT 'flagged_review', person_id, person_id, validation_comments FROM scored_review WHERE issues > 0
)
SELECT * FROM listed WHERE worklist IS NOT NULL
