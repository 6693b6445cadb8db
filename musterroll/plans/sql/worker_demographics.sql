-- uses: real_dates
SELECT nationality, sex, marital_status, count(*) AS worker_count, avg(age) AS avg_age
FROM workers LEFT JOIN real_dates ON text = birth_date
GROUP BY ALL
