-- uses: consolidated_issues
SELECT split_part(issue_description, ':', 1) || ':' AS issue_type, count(*) AS issue_count,
       (20000 * count(*) // sum(count(*)) OVER () + 1) // 2 / 100 AS percentage
FROM consolidated_issues
GROUP BY issue_type
