-- uses: real_dates
WITH judged AS (
    SELECT unique_id, contact_type, contact_value, nullif(concat_ws(',',
        if(contact_type NOT IN ('EMAIL', 'PHONE', 'MOBILE'), 'contact_type:allowed_values', NULL),
        if(contact_type IS NULL, 'contact_type:not_null', NULL),
        if(contact_value IS NULL, 'contact_value:not_null', NULL),
        if(contact_type = 'EMAIL'
               AND NOT regexp_full_match(contact_value, '[A-Za-z0-9._%+-]+@[A-Za-z0-9.-]+\.[A-Za-z]{2,}')
           OR contact_type IN ('PHONE', 'MOBILE')
               AND NOT regexp_full_match(contact_value, '\+?[0-9 \x09-\x0D()-]+'), 'contact_value:pattern', NULL),
        if(effective_from IS NOT NULL AND effective_from NOT IN (SELECT text FROM real_dates),
           'effective_from:date_format', NULL),
        if(effective_from IS NULL, 'effective_from:not_null', NULL),
        if(effective_to IS NOT NULL AND effective_to NOT IN (SELECT text FROM real_dates),
           'effective_to:date_format', NULL),
        if(effective_to IS NULL, 'effective_to:not_null', NULL),
        if(worker_unique_id IS NOT NULL AND worker_unique_id NOT IN (SELECT unique_id FROM workers),
           'worker_unique_id:foreign_key', NULL),
        if(worker_unique_id IS NULL, 'worker_unique_id:not_null', NULL)
    ), '') AS broken_rules
    FROM communications
)
SELECT unique_id, contact_type, contact_value, if(broken_rules IS NULL, 'PASS', 'QUARANTINE') AS route, broken_rules
FROM judged
