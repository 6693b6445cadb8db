WITH RECURSIVE above (employee_id, superior) AS (
    SELECT employee_id, employee_id FROM employees
    UNION
    SELECT above.employee_id, next.employee_id
    FROM above JOIN employees here ON here.employee_id = superior
    JOIN employees next ON next.employee_id = here.manager_id
), tops AS (
    SELECT employee_id AS superior, if(manager_id IS NULL, 'OK', 'BROKEN') AS status
    FROM employees
    WHERE manager_id IS NULL OR manager_id NOT IN (SELECT employee_id FROM employees)
), lines AS (
    SELECT employee_id, coalesce(max(status), 'LOOP') AS chain_status,
           max(superior) FILTER (status IS NOT NULL) AS top_employee_id,
           if(max(status) IS NULL, NULL, count(*) - 1)::INTEGER AS chain_depth
    FROM above LEFT JOIN tops USING (superior)
    GROUP BY employee_id
)
SELECT *,
       (SELECT count(*) FROM employees WHERE manager_id = lines.employee_id AND employee_id <> manager_id)
           AS direct_reports,
       (SELECT count(*) - 1 FROM above WHERE superior = lines.employee_id) AS total_reports
FROM lines
