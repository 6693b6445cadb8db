SELECT check_type, key_value, count(*) AS record_count
FROM (SELECT 'duplicate_workers' AS check_type, employee_number AS key_value FROM workers
      UNION ALL SELECT 'duplicate_assignments', assignment_number FROM assignments)
GROUP BY ALL
HAVING record_count > 1
