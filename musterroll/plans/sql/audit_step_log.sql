-- uses: name_stages, email_validation, nino_stages, nino_verdicts, dob_validation, uk_address_cleanse
-- uses: job_history_validation, standard_job_titles
WITH steps (job_name, step) AS (
    SELECT 'people_cleanse', unnest([
        ('Remove spaces', 'FIRST_NAME', count(*) FILTER (regexp_matches(first_name, '^ | $|^$'))),
        ('Remove spaces', 'MIDDLE_NAMES', count(*) FILTER (regexp_matches(middle_names, '^ | $|^$'))),
        ('Remove spaces', 'LAST_NAME', count(*) FILTER (regexp_matches(last_name, '^ | $|^$'))),
        ('Remove numeric values', 'SUFFIX', count(*) FILTER (regexp_matches(suffix, '[0-9 ]|^$')))])
    FROM per_all_people_f
    UNION ALL
    SELECT 'name_validation', unnest([
        ('Standardize case', 'FIRST_NAME', count(*) FILTER (first_name IS DISTINCT FROM cased_first_name)),
        ('Standardize case', 'MIDDLE_NAMES', count(*) FILTER (middle_names IS DISTINCT FROM cased_middle_names)),
        ('Standardize case', 'LAST_NAME', count(*) FILTER (last_name IS DISTINCT FROM cased_last_name)),
        ('Standardize case', 'KNOWN_AS', count(*) FILTER (known_as IS DISTINCT FROM cased_known_as)),
        ('Clean name patterns', 'NAME_FIELDS', count(*) FILTER (cased_first_name <> spaced_first_name
            OR cased_middle_names <> spaced_middle_names OR cased_last_name <> clean_last_name)),
        ('Validate required fields', 'NAME_FIELDS', count(*) FILTER (spaced_first_name || clean_last_name IS NULL))])
    FROM name_stages
    UNION ALL
    SELECT 'email_validation', unnest([
        ('Validate format', 'EMAIL_ADDRESS', count(*) FILTER (is_valid_format = 'N')),
        ('Standardize format', 'EMAIL_ADDRESS', count(*) FILTER (clean.email_address <> raw.email_address)),
        ('Identify duplicates', 'EMAIL_ADDRESS', count(*) FILTER (is_duplicate = 'Y'))])
    FROM email_validation clean JOIN per_email_addresses raw USING (email_address_id)
    UNION ALL
    SELECT 'nino_validation', unnest([
        ('Remove spaces', 'NATIONAL_IDENTIFIER', count(*) FILTER (standard_nino <> national_identifier)),
        ('Validate NINO', 'NATIONAL_IDENTIFIER', count(*) FILTER (status <> 'VALID')),
        ('Add NINO suggestions', 'NATIONAL_IDENTIFIER', count(suggested_nino))])
    FROM nino_stages JOIN nino_verdicts ON number = standard_nino
    UNION ALL
    SELECT 'dob_validation', unnest([
        ('Basic validation', 'DATE_OF_BIRTH', count(*) FILTER (status IN ('INVALID', 'FUTURE'))),
        ('Age range validation', 'DATE_OF_BIRTH',
            count(*) FILTER (status IN ('WARNING', 'IMPLAUSIBLE', 'SENIOR', 'CENTURY_ERROR'))),
        ('Date format checks', 'DATE_OF_BIRTH', count(*) FILTER (status = 'CENTURY_ERROR')),
        ('Cross-validation', 'DATE_OF_BIRTH', count(*) FILTER (status LIKE 'CROSS%')),
        ('Add age categories', 'DATE_OF_BIRTH', count(*) FILTER (status = 'VALID'))])
    FROM (SELECT dob_validation_status AS status FROM dob_validation)
    UNION ALL
    SELECT 'uk_address_cleanse', unnest([
        ('Standardize county', 'REGION_1', count(*) FILTER (clean.region_1 <> raw.region_1)),
        ('Format UK postcodes', 'POSTAL_CODE', count(*) FILTER (clean.postal_code <> raw.postal_code)),
        ('Mark invalid UK postcodes', 'POSTAL_CODE', count(*) FILTER (is_valid_uk_postcode = 'N')),
        ('Remove spaces', 'ADDRESS_LINE1', count(*) FILTER (clean.address_line1 IS DISTINCT FROM raw.address_line1)),
        ('Remove spaces', 'ADDRESS_LINE2', count(*) FILTER (clean.address_line2 IS DISTINCT FROM raw.address_line2)),
        ('Remove spaces', 'TOWN_OR_CITY', count(*) FILTER (clean.town_or_city IS DISTINCT FROM raw.town_or_city)),
        ('Identify incomplete UK addresses', 'ADDRESS', count(*) FILTER (is_complete = 'N'))])
    FROM uk_address_cleanse clean JOIN per_addresses raw USING (address_id)
    UNION ALL
    SELECT 'job_history_validation', unnest([
        ('Validate dates', 'EFFECTIVE_DATES', count(*) FILTER (has_valid_dates = 'N')),
        ('Identify overlaps', 'ASSIGNMENTS', count(*) FILTER (has_overlap = 'Y')),
        ('Flag incomplete', 'ASSIGNMENTS', count(*) FILTER (is_complete = 'N'))])
    FROM job_history_validation
    UNION ALL
    SELECT 'job_history_validation',
        ('Standardize titles', 'JOB_TITLE', count(*) FILTER (original_title <> standard_title))
    FROM standard_job_titles
)
SELECT job_name, step[1] AS operation, step[2] AS field_name, step[3] AS records_affected,
       (sum(step[3]) OVER (PARTITION BY job_name, step[2]))::BIGINT AS field_total
FROM steps
