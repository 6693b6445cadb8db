-- uses: worker_periods
SELECT department_id, count(DISTINCT worker_unique_id) AS worker_count, count(*) AS total_assignments,
       avg(ends - starts) AS avg_duration, min(ends - starts)::INTEGER AS min_duration,
       max(ends - starts)::INTEGER AS max_duration, median(ends - starts) AS median_duration
FROM assignments JOIN worker_periods ON table_name = 'assignments' AND row_key = unique_id
GROUP BY ALL
