-- uses: standard_job_titles
SELECT assignment_id, person_id, effective_start_date, effective_end_date, job_id, original_title, standard_title,
       CASE WHEN effective_start_date > effective_end_date THEN 'N' ELSE 'Y' END AS has_valid_dates,
       CASE WHEN primary_flag = 'Y' AND EXISTS (
                SELECT 1 FROM per_all_assignments_f other
                WHERE other.primary_flag = 'Y' AND other.person_id = this.person_id
                  AND other.assignment_id <> this.assignment_id
                  AND other.effective_start_date <= this.effective_end_date
                  AND this.effective_start_date <= other.effective_end_date)
            THEN 'Y' ELSE 'N' END AS has_overlap,
       CASE WHEN list_count([job_id, organization_id, assignment_status_type_id]) = 3
             AND list_count([effective_start_date, effective_end_date]) = 2 THEN 'Y' ELSE 'N' END AS is_complete
FROM per_all_assignments_f this LEFT JOIN standard_job_titles USING (job_id)
