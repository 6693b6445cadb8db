-- uses: assigned_workers, real_dates
SELECT department_id, count(DISTINCT unique_id) AS worker_count, avg(age) AS avg_age, min(age) AS min_age,
       max(age) AS max_age
FROM assigned_workers LEFT JOIN real_dates ON text = birth_date
GROUP BY ALL
