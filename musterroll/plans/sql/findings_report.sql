-- uses: address_assessment, email_validation, email_duplicate_report, name_validation, nino_validation
-- uses: nino_shared_report, dq_review, department_members
WITH holders AS (
    SELECT DISTINCT email_address, person_id, person_id IN (SELECT person_id FROM dq_review) AS reviewed
    FROM email_validation
    WHERE email_validation_status = 'DUPLICATE'
), placed AS (
    SELECT email_address, person_id, organization_id FROM holders JOIN department_members USING (person_id) WHERE reviewed
), judged AS (
    SELECT 'address' AS section,
           unnest(['missing_postcode', 'missing_town', 'unspaced_postcode', 'fully_valid']) AS finding,
           unnest([
               postal_code IS NULL,
               town_or_city IS NULL,
               postal_code_status = 'Invalid' AND strlen(postal_code) = length(postal_code) AND regexp_full_match(
                   upper(postal_code),
                   'GIR0AA|([A-Z][0-9]{1,2}|[A-Z][A-HJ-Y][0-9]{1,2}|[A-Z][0-9][A-Z]|[A-Z][A-HJ-Y][0-9]?[A-Z])[0-9][A-Z]{2}'
               ),
               house_number IS NOT NULL AND postal_code IS NOT NULL AND postal_code_status = 'Valid'
           ]) AS holds
    FROM address_assessment
    UNION ALL
    SELECT 'email', unnest(['missing_at', 'personal']), unnest([email_address NOT LIKE '%@%', email_type = 'PERSONAL'])
    FROM email_validation
    UNION ALL
    SELECT 'shared_email', 'active_inactive',
           email_address IN (SELECT email_address FROM holders GROUP BY ALL HAVING count(DISTINCT reviewed) = 2)
    FROM email_duplicate_report
    UNION ALL
    SELECT 'shared_email', 'cross_department', email_address IN (
               SELECT email_address FROM placed one JOIN placed other USING (email_address)
               WHERE one.person_id <> other.person_id AND one.organization_id <> other.organization_id)
    FROM email_duplicate_report
    UNION ALL
    SELECT 'name', unnest(['special_characters', 'multipart_last_name']),
           unnest([regexp_matches(concat(first_name, last_name), '[^\p{L} ''-]'), regexp_matches(last_name, '[ -]')])
    FROM name_validation
    UNION ALL
    SELECT 'nino', unnest(['invalid_prefix', 'invalid_suffix', 'temporary', 'missing_characters']),
           unnest([
               nino_validation_message LIKE 'Invalid prefix%',
               nino_validation_message LIKE 'Invalid suffix%',
               national_identifier LIKE 'TN %',
               length(national_identifier) < 9
           ])
    FROM nino_validation
    UNION ALL
    SELECT 'nino', 'shared', national_identifier IN (SELECT national_identifier FROM nino_shared_report)
    FROM nino_validation
), findings (section, finding) AS (
    SELECT 'address', unnest(['missing_postcode', 'missing_town', 'unspaced_postcode', 'fully_valid'])
    UNION ALL SELECT 'email', unnest(['missing_at', 'personal'])
    UNION ALL SELECT 'shared_email', unnest(['active_inactive', 'cross_department'])
    UNION ALL SELECT 'name', unnest(['special_characters', 'multipart_last_name'])
    UNION ALL SELECT 'nino', unnest(['invalid_prefix', 'invalid_suffix', 'temporary', 'missing_characters', 'shared'])
)
SELECT section, finding, count(*) FILTER (holds) AS record_count, count(judged.finding) AS base_count,
       (20000 * record_count // nullif(base_count, 0) + 1) // 2 / 100 AS percentage
FROM findings LEFT JOIN judged USING (section, finding)
GROUP BY section, finding
