-- uses: dq_review_history
WITH flags AS (
    SELECT person_id, creation_date, unnest(['name', 'email', 'dob', 'nino', 'address']) AS domain_name,
           unnest([has_name_issues, has_email_issues, has_dob_issues, has_nino_issues, has_address_issues]) AS flag
    FROM dq_review_history
), sightings AS (
    SELECT seen.person_id, seen.domain_name, seen.creation_date, min(clean.creation_date) AS resolved_on
    FROM flags seen
    LEFT JOIN flags clean ON clean.person_id = seen.person_id AND clean.domain_name = seen.domain_name
        AND clean.flag = 'N' AND clean.creation_date > seen.creation_date
    WHERE seen.flag = 'Y'
    GROUP BY ALL
)
SELECT person_id, domain_name, min(creation_date) AS opened_on, max(creation_date) AS last_seen_on, resolved_on,
       CASE WHEN resolved_on IS NOT NULL THEN 'RESOLVED' WHEN last_seen_on = DATE '2025-01-15' THEN 'OPEN'
            ELSE 'LAPSED' END AS status,
       (coalesce(resolved_on, last_seen_on) - opened_on)::INTEGER AS days_open
FROM sightings
GROUP BY person_id, domain_name, resolved_on
