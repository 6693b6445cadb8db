SELECT DISTINCT ON (assignment_id) assignment_id, effective_start_date, effective_end_date, person_id, primary_flag,
       assignment_status_type_id, organization_id, job_id, last_update_date
FROM per_all_assignments_f
ORDER BY assignment_id, effective_start_date DESC NULLS LAST, last_update_date DESC
