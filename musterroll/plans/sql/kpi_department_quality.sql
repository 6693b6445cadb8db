-- uses: scored_review, department_members
SELECT department_name, parent_organization_id, count(*) AS total_records,
       (20000 * count(*) FILTER (issues = 0) // count(*) + 1) // 2 / 100 AS department_quality_score,
       count(*) FILTER (has_name_issues = 'Y') AS name_issues, count(*) FILTER (has_email_issues = 'Y') AS email_issues
FROM scored_review JOIN (SELECT DISTINCT * EXCLUDE organization_id FROM department_members) USING (person_id)
GROUP BY ALL
