-- uses: daily_verdicts
SELECT person_id, valid_from, valid_to, COLUMNS('_issues$')
FROM (
    SELECT * EXCLUDE today, min(today) AS valid_from, max(today) AS valid_to
    FROM (
        SELECT *, today - (row_number() OVER same_verdict)::INTEGER AS run
        FROM daily_verdicts
        WINDOW same_verdict AS (
            PARTITION BY person_id, has_name_issues, has_email_issues, has_dob_issues, has_nino_issues,
                         has_address_issues
            ORDER BY today
        )
    )
    GROUP BY ALL
)
