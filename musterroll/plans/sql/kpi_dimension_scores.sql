-- uses: scored_review, reviewed_versions
WITH judged AS (
    SELECT trim(first_name, ' ') <> '' AND trim(last_name, ' ') <> '' AND trim(national_identifier, ' ') <> ''
               AND date_of_birth IS NOT NULL
               AND person_id IN (SELECT person_id FROM per_email_addresses WHERE trim(email_address, ' ') <> '')
               AS completeness_score,
           issues = 0 AS accuracy_score,
           NOT regexp_matches(coalesce(validation_comments, ''), 'inconsistent|mismatch|conflict') AS consistency_score
    FROM scored_review JOIN reviewed_versions USING (person_id)
)
SELECT count(*) AS total_records,
       (20000 * count(nullif(COLUMNS('.*'), false)) // nullif(count(*), 0) + 1) // 2 / 100 AS '\0'
FROM judged
