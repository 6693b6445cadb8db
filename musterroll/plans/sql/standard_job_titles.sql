SELECT job_id, job_title AS original_title,
       CASE WHEN regexp_matches(job_title, 'Sales Rep|Account Executive', 'i') THEN 'Sales Representative'
            WHEN regexp_matches(job_title, 'Software Eng|SW Eng|Programmer Analyst', 'i') THEN 'Software Engineer'
            ELSE job_title END AS standard_title
FROM per_jobs
