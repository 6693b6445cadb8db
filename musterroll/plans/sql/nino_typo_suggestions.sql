-- uses: nino_stages
SELECT person_id, effective_start_date, employee_number, nino AS original_nino, suggested_nino, hints
FROM nino_stages
WHERE has_typo
