-- uses: people_cleanse, name_validation, email_validation, nino_validation, dob_validation, uk_address_cleanse
-- uses: address_assessment, work_address_build, job_history_validation, dq_review, dq_summary
-- uses: consolidated_issues, audit_step_log, audit_cell_log
SELECT 'people_cleanse' AS table_name, count(*) AS row_count FROM people_cleanse
UNION ALL SELECT 'name_validation', count(*) FROM name_validation
UNION ALL SELECT 'email_validation', count(*) FROM email_validation
UNION ALL SELECT 'nino_validation', count(*) FROM nino_validation
UNION ALL SELECT 'dob_validation', count(*) FROM dob_validation
UNION ALL SELECT 'uk_address_cleanse', count(*) FROM uk_address_cleanse
UNION ALL SELECT 'address_assessment', count(*) FROM address_assessment
UNION ALL SELECT 'work_address_build', count(*) FROM work_address_build
UNION ALL SELECT 'job_history_validation', count(*) FROM job_history_validation
UNION ALL SELECT 'dq_review', count(*) FROM dq_review
UNION ALL SELECT 'dq_summary', count(*) FROM dq_summary
UNION ALL SELECT 'consolidated_issues', count(*) FROM consolidated_issues
UNION ALL SELECT 'audit_step_log', count(*) FROM audit_step_log
UNION ALL SELECT 'audit_cell_log', count(*) FROM audit_cell_log
