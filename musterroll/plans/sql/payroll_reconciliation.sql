-- uses: current_employees
WITH postings AS (
    SELECT DISTINCT ON (person_id) person_id, organization_id, job_id AS hr_job_id
    FROM per_all_assignments_f
    WHERE primary_flag = 'Y' AND DATE '2025-01-15' BETWEEN effective_start_date AND effective_end_date
    ORDER BY person_id, effective_start_date DESC, last_update_date DESC, assignment_id DESC
), in_both AS (
    SELECT employee_id AS person_id, * FROM employees SEMI JOIN current_employees ON person_id = employee_id
)
SELECT DISTINCT person_id, 'NOT_ON_PAYROLL' AS finding, NULL::BIGINT AS payroll_value, NULL::BIGINT AS hr_value
FROM current_employees ANTI JOIN employees ON person_id = employee_id
UNION ALL
SELECT employee_id, 'NOT_EMPLOYED', NULL, NULL FROM employees ANTI JOIN current_employees ON person_id = employee_id
UNION ALL
SELECT person_id, 'NO_PRIMARY_ASSIGNMENT', NULL, NULL FROM in_both ANTI JOIN postings USING (person_id)
UNION ALL
SELECT person_id, 'OTHER_DEPARTMENT', department_id, organization_id
FROM in_both JOIN postings USING (person_id) WHERE department_id IS DISTINCT FROM organization_id
UNION ALL
SELECT person_id, 'OTHER_JOB', job_id, hr_job_id
FROM in_both JOIN postings USING (person_id) WHERE job_id IS DISTINCT FROM hr_job_id
