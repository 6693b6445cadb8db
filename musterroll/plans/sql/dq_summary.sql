-- uses: scored_review
SELECT count(*) AS total_records,
       count(*) FILTER (issues > 0) AS records_with_issues,
       (20000 * count(*) FILTER (issues > 0) // nullif(count(*), 0) + 1) // 2 / 100 AS percentage_with_issues,
       (20000 * count(*) FILTER (issues = 0) // nullif(count(*), 0) + 1) // 2 / 100 AS quality_score,
       CASE WHEN quality_score >= 90 THEN 'Green' WHEN quality_score >= 70 THEN 'Yellow'
            WHEN quality_score < 70 THEN 'Red' END AS quality_band,
       count(nullif(COLUMNS('^has_(.*_issues)$'), 'N')) AS '\1',
       (SELECT string_agg(person_types || ': ' || flawed, chr(10) ORDER BY person_types)
        FROM (SELECT person_types, count(*) AS flawed FROM scored_review WHERE issues > 0 GROUP BY ALL))
           AS issues_by_person_type,
       (SELECT string_agg(format('Person ID: {} | Type: {} | Issues: {}', person_id, person_types, validation_comments),
                          chr(10) ORDER BY person_id)
        FROM (SELECT * FROM scored_review WHERE issues > 0 ORDER BY person_id LIMIT 5)) AS sample_records
FROM scored_review
