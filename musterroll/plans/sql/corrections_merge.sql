-- uses: nino_stages, nino_verdicts
WITH judged AS (
    SELECT *, coalesce(status = 'VALID', false) AS nino_corrected,
           coalesce(date_of_birth BETWEEN DATE '1900-01-02' AND DATE '1907-01-15', false) AS dob_corrected
    FROM nino_stages LEFT JOIN nino_verdicts ON number = suggested_nino
)
SELECT DISTINCT person_id, effective_start_date, last_update_date,
       if(nino_corrected, suggested_nino, national_identifier) AS national_identifier,
       if(dob_corrected, (date_of_birth + INTERVAL 100 YEAR)::DATE, date_of_birth) AS date_of_birth,
       nino_corrected, dob_corrected
FROM judged
