-- uses: dq_review, name_validation, email_validation, uk_address_cleanse, dob_validation, nino_validation
WITH lacking AS (
    SELECT *, concat_ws(', ', if(address_line1 IS NULL, 'address_line1', NULL),
                        if(town_or_city IS NULL, 'town_or_city', NULL),
                        if(postal_code IS NULL, 'postal_code', NULL)) AS parts
    FROM uk_address_cleanse
), described (person_id, issue_description) AS (
    SELECT person_id, CASE 'Y' WHEN has_missing_required THEN 'Name issue: Missing required fields.'
                               WHEN has_name_inconsistency THEN 'Name issue: Inconsistent name fields.' END
    FROM name_validation
    UNION ALL
    SELECT person_id, 'Email issue: ' || nullif(email_validation_status, 'VALID') FROM email_validation
    UNION ALL
    SELECT person_id, CASE WHEN parts <> '' THEN 'Address issue: Incomplete address (' || parts || ').'
                           WHEN is_valid_uk_postcode = 'N' THEN 'Address issue: Invalid UK postcode.' END
    FROM lacking
    UNION ALL
    SELECT person_id, 'DOB issue: ' || dob_validation_message
    FROM dob_validation WHERE dob_validation_status <> 'SENIOR'
    UNION ALL
    SELECT person_id, concat('NINO issue: ', nino_validation_message, ' Suggested: ' || suggested_nino)
    FROM nino_validation WHERE nino_validation_status <> 'VALID'
)
SELECT person_id, employee_number, masked_first_name, masked_last_name, issue_description
FROM described JOIN dq_review USING (person_id)
WHERE issue_description IS NOT NULL
