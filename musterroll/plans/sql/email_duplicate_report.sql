-- uses: email_validation
SELECT email_address, count(*) AS occurrence_count, count(DISTINCT person_id) AS person_count
FROM email_validation
WHERE email_validation_status = 'DUPLICATE'
GROUP BY ALL
