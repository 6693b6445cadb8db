-- uses: nino_validation
SELECT national_identifier, count(DISTINCT person_id) AS person_count, count(*) AS row_count,
       min(person_id) AS first_person_id, max(person_id) AS last_person_id
FROM nino_validation
WHERE nino_validation_status = 'VALID'
GROUP BY ALL
HAVING person_count > 1
