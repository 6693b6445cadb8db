-- uses: assigned_workers
SELECT department_id, nationality, count(*) AS worker_count,
       (20000 * count(*) // sum(count(*)) OVER (PARTITION BY department_id) + 1) // 2 / 100 AS percentage
FROM assigned_workers
GROUP BY department_id, nationality
