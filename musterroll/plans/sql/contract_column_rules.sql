-- uses: worker_cells
WITH judged AS (
    SELECT *,
           text IS NULL AND column_name <> 'address_line2' AS not_null,
           column_name LIKE '%unique_id' AND NOT regexp_full_match(
               text, '[0-9a-f]{8}-[0-9a-f]{4}-4[0-9a-f]{3}-[89ab][0-9a-f]{3}-[0-9a-f]{12}') AS pattern,
           NOT CASE column_name WHEN 'sex' THEN text IN ('M', 'F', 'O')
                                WHEN 'marital_status' THEN text IN ('S', 'M', 'D', 'W')
                                WHEN 'address_type' THEN text IN ('HOME', 'WORK', 'OTHER')
                                WHEN 'contact_type' THEN text IN ('EMAIL', 'PHONE')
                                WHEN 'primary_flag' THEN text IN ('Y', 'N') END AS allowed_values,
           NOT CASE WHEN column_name IN ('first_name', 'last_name') THEN length(text) BETWEEN 2 AND 50
                    WHEN column_name IN ('nationality', 'country') THEN length(text) BETWEEN 2 AND 3
                    WHEN column_name = 'address_line1' THEN length(text) BETWEEN 1 AND 100
                    WHEN column_name = 'address_line2' THEN length(text) <= 100
                    WHEN column_name = 'postal_code' THEN length(text) BETWEEN 1 AND 20
                    WHEN column_name IN ('person_id', 'employee_number', 'city', 'state', 'assignment_number',
                                         'position_id', 'department_id', 'location_id')
                    THEN length(text) BETWEEN 1 AND 50 END AS length
    FROM worker_cells
)
SELECT table_name, row_key, column_name, rule_name, text AS failing_value
FROM judged UNPIVOT (broken FOR rule_name IN (not_null, pattern, allowed_values, length))
WHERE broken
