WITH all_rows (table_name, fields) AS (
    SELECT 'per_all_people_f', [UNPACK(COLUMNS(*)::VARCHAR)] FROM per_all_people_f
    UNION ALL SELECT 'per_all_assignments_f', [UNPACK(COLUMNS(*)::VARCHAR)] FROM per_all_assignments_f
    UNION ALL SELECT 'per_addresses', [UNPACK(COLUMNS(*)::VARCHAR)] FROM per_addresses
    UNION ALL SELECT 'per_email_addresses', [UNPACK(COLUMNS(*)::VARCHAR)] FROM per_email_addresses
    UNION ALL SELECT 'per_person_type_usages_f', [UNPACK(COLUMNS(*)::VARCHAR)] FROM per_person_type_usages_f
    UNION ALL SELECT 'employees', [UNPACK(COLUMNS(*)::VARCHAR)] FROM employees
    UNION ALL SELECT 'per_jobs', [UNPACK(COLUMNS(*)::VARCHAR)] FROM per_jobs
    UNION ALL SELECT 'hr_departments', [UNPACK(COLUMNS(*)::VARCHAR)] FROM hr_departments
    UNION ALL SELECT 'workers', [UNPACK(COLUMNS(*))] FROM workers
    UNION ALL SELECT 'addresses', [UNPACK(COLUMNS(*))] FROM addresses
    UNION ALL SELECT 'assignments', [UNPACK(COLUMNS(*))] FROM assignments
    UNION ALL SELECT 'communications', [UNPACK(COLUMNS(*))] FROM communications
), widths (table_name, column_count) AS (
    VALUES ('per_all_people_f', 14), ('per_all_assignments_f', 16), ('per_addresses', 15), ('per_email_addresses', 8),
           ('per_person_type_usages_f', 5), ('employees', 11), ('per_jobs', 2), ('hr_departments', 9),
           ('workers', 11), ('addresses', 11), ('assignments', 8), ('communications', 7)
)
SELECT table_name, count(fields) AS row_count, count(DISTINCT fields) AS distinct_rows,
       count(DISTINCT fields[1]) AS distinct_keys, column_count
FROM widths LEFT JOIN all_rows USING (table_name)
GROUP BY ALL
