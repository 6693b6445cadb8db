-- uses: name_stages, nino_stages, nino_verdicts, birth_verdicts
WITH ninos AS (
    SELECT DISTINCT national_identifier, status FROM nino_stages JOIN nino_verdicts ON number = standard_nino
), births AS (
    SELECT DISTINCT date_of_birth, effective_start_date AS hired, status
    FROM birth_verdicts WHERE today = DATE '2025-01-15'
)
SELECT person_id, effective_start_date, last_update_date,
       if(spaced_first_name || clean_last_name IS NULL, 'Y', 'N') AS has_missing_required,
       if(cased_known_as IS NULL
          OR lower(cased_known_as) IN (lower(spaced_first_name), lower(spaced_first_name[1] || clean_last_name)),
          'N', 'Y') AS has_name_inconsistency,
       ninos.status AS nino_validation_status, births.status AS dob_validation_status,
       if('Y' IN (has_missing_required, has_name_inconsistency) OR ninos.status <> 'VALID'
          OR births.status NOT IN ('VALID', 'SENIOR'), 'REVIEW', 'PASS') AS route
FROM name_stages
LEFT JOIN ninos USING (national_identifier)
LEFT JOIN births ON births.date_of_birth = name_stages.date_of_birth AND hired IS NOT DISTINCT FROM effective_start_date
