-- uses: standard_job_titles
SELECT original_title AS original_job_title, standard_title AS job_title, count(*) AS occurrence_count
FROM per_all_assignments_f JOIN standard_job_titles USING (job_id)
WHERE original_title <> standard_title
GROUP BY ALL
