WITH month_ends AS (
    SELECT last_day(unnest(generate_series(DATE '2020-01-01', DATE '2024-12-01', INTERVAL 1 MONTH))) AS month_end
), employed AS (
    SELECT person_id, month_end
    FROM per_all_people_f JOIN month_ends ON month_end BETWEEN effective_start_date AND effective_end_date
    WHERE current_employee_flag = 'Y'
)
SELECT month_end, organization_id, count(DISTINCT person_id) AS headcount,
       count(DISTINCT assignment_id) AS assignment_count
FROM per_all_assignments_f
JOIN month_ends ON month_end BETWEEN effective_start_date AND effective_end_date
SEMI JOIN employed USING (person_id, month_end)
WHERE assignment_status_type_id = 1
GROUP BY ALL
