-- uses: name_validation, email_validation, nino_validation, dob_validation, address_assessment
WITH statuses (domain_name, status) AS (
    SELECT 'name', CASE 'Y' WHEN has_missing_required THEN 'MISSING' WHEN has_name_inconsistency THEN 'INCONSISTENT'
                            ELSE 'VALID' END
    FROM name_validation
    UNION ALL SELECT 'email', email_validation_status FROM email_validation
    UNION ALL SELECT 'nino', nino_validation_status FROM nino_validation
    UNION ALL SELECT 'dob', dob_validation_status FROM dob_validation
    UNION ALL SELECT 'postcode', postal_code_status FROM address_assessment
)
SELECT domain_name, status, count(*) AS record_count,
       (20000 * count(*) // sum(count(*)) OVER (PARTITION BY domain_name) + 1) // 2 / 100 AS percentage
FROM statuses
GROUP BY domain_name, status
