-- uses: active_workers_as_of
SELECT email_address_id AS contact_id, person_id, email_type AS contact_type,
       email_address AS contact_value, primary_flag
FROM per_email_addresses SEMI JOIN active_workers_as_of USING (person_id)
WHERE DATE '2025-01-15' BETWEEN date_from AND coalesce(date_to, 'infinity')
