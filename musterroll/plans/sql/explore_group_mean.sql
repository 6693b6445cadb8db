SELECT job_id, count(salary) AS value_count, avg(salary) AS mean_value FROM employees GROUP BY ALL
