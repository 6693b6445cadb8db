-- uses: nino_stages, nino_verdicts
SELECT person_id, effective_start_date, employee_number, standard_nino AS national_identifier,
       status AS nino_validation_status, concat_ws(' ', message, hints) AS nino_validation_message, suggested_nino
FROM nino_stages JOIN nino_verdicts ON number = standard_nino
