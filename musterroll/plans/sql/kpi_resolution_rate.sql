-- uses: dq_review_history
SELECT flawed.creation_date AS issue_date, count(*) AS total_issues,
       count(*) FILTER (later.total_issues = 0) AS resolved_issues,
       (20000 * resolved_issues // count(*) + 1) // 2 / 100 AS resolution_rate
FROM dq_review_history flawed
ASOF LEFT JOIN dq_review_history later
    ON later.person_id = flawed.person_id AND flawed.creation_date < later.creation_date
WHERE flawed.total_issues > 0
GROUP BY issue_date
