-- uses: scored_review
SELECT validation_comments, count(*) AS issue_count,
       (20000 * count(*) // sum(count(*)) OVER () + 1) // 2 / 100 AS percentage,
       count(*) FILTER (contains(person_types, 'EMPLOYEE')) AS employee_impact,
       count(*) FILTER (contains(person_types, 'CONTRACTOR')) AS contractor_impact
FROM scored_review
WHERE issues > 0
GROUP BY validation_comments
