-- uses: email_validation
SELECT clean.email_address, count(*) AS occurrence_count, min(clean.person_id) AS first_person_id,
       max(clean.person_id) AS last_person_id, max(last_update_date) AS last_seen
FROM email_validation clean JOIN per_email_addresses USING (email_address_id)
WHERE email_validation_status = 'DUPLICATE'
GROUP BY ALL
