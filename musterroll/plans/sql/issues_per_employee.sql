-- uses: consolidated_issues
SELECT person_id, employee_number, masked_first_name, masked_last_name, count(*) AS issue_count
FROM consolidated_issues
GROUP BY ALL
