-- uses: dq_review_history, department_members
SELECT department_name, creation_date AS validation_date, count(*) AS total_records,
       (20000 * count(*) FILTER (total_issues = 0) // count(*) + 1) // 2 / 100 AS department_quality_score
FROM dq_review_history JOIN (SELECT DISTINCT person_id, department_name FROM department_members) USING (person_id)
GROUP BY ALL
