WITH judged AS (
    SELECT email_address_id, person_id, lower(e.email_address) AS email_address,
           email_type, primary_flag, date_from, date_to,
           CASE WHEN NOT regexp_full_match(e.email_address, '[A-Za-z0-9._%+-]+@[A-Za-z0-9.-]+\.[A-Za-z]{2,}')
                THEN 'N' ELSE 'Y' END AS is_valid_format,
           CASE WHEN EXISTS (SELECT 1 FROM per_email_addresses o
                             WHERE lower(o.email_address) = lower(e.email_address) AND o.person_id <> e.person_id)
                THEN 'Y' ELSE 'N' END AS is_duplicate,
           CASE WHEN contains(e.email_address, '@') THEN split_part(lower(e.email_address), '@', -1) END AS email_domain
    FROM per_email_addresses e
)
SELECT *,
       CASE email_domain WHEN 'legacy.example' THEN 'staff.example' END AS standard_company_domain,
       CASE WHEN is_valid_format = 'N' THEN 'INVALID'
            WHEN is_duplicate = 'Y' THEN 'DUPLICATE'
            WHEN standard_company_domain IS NOT NULL THEN 'NON_STANDARD_DOMAIN'
            ELSE 'VALID' END AS email_validation_status
FROM judged
