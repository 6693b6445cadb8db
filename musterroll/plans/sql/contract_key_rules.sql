WITH versions (table_name, column_name, id, starts, ends) AS (
    SELECT 'per_all_people_f', 'person_id', person_id, effective_start_date, effective_end_date FROM per_all_people_f
    UNION ALL
    SELECT 'per_all_assignments_f', 'assignment_id', assignment_id, effective_start_date, effective_end_date
    FROM per_all_assignments_f
), mentions (table_name, person_id) AS (
    SELECT 'per_all_assignments_f', person_id FROM per_all_assignments_f
    UNION ALL SELECT 'per_addresses', person_id FROM per_addresses
    UNION ALL SELECT 'per_email_addresses', person_id FROM per_email_addresses
)
SELECT table_name, column_name, 'unique_key' AS rule_name, concat(id, '|', starts, '|', ends) AS key_value,
       count(*) AS record_count
FROM versions GROUP BY ALL HAVING count(*) > 1
UNION ALL
SELECT 'per_all_people_f', 'employee_number', 'unique', employee_number, count(DISTINCT person_id) AS owners
FROM per_all_people_f WHERE employee_number IS NOT NULL GROUP BY employee_number HAVING owners > 1
UNION ALL
SELECT table_name, 'person_id', 'foreign_key', person_id::VARCHAR, count(*)
FROM mentions ANTI JOIN per_all_people_f USING (person_id) WHERE person_id IS NOT NULL GROUP BY table_name, person_id
