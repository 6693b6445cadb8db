WITH cells (table_name, row_key, column_name, text) AS (
    SELECT 'per_all_people_f', person_id,
           unnest(['effective_start_date', 'effective_end_date', 'date_of_birth',
                   'first_name', 'last_name', 'sex', 'employee_number']),
           unnest([effective_start_date::VARCHAR, effective_end_date::VARCHAR, date_of_birth::VARCHAR,
                   first_name, last_name, sex, employee_number])
    FROM per_all_people_f
    UNION ALL
    SELECT 'per_all_assignments_f', assignment_id, unnest(['effective_start_date', 'effective_end_date', 'person_id']),
           unnest([effective_start_date::VARCHAR, effective_end_date::VARCHAR, person_id::VARCHAR])
    FROM per_all_assignments_f
    UNION ALL
    SELECT 'per_addresses', address_id, unnest(['person_id', 'date_from', 'address_type', 'postal_code']),
           unnest([person_id::VARCHAR, date_from::VARCHAR, address_type, postal_code])
    FROM per_addresses
), judged AS (
    SELECT *,
           text IS NULL AS not_null,
           table_name = 'per_all_people_f' AND column_name LIKE '%date%'
               AND try_cast(text AS DATE) NOT BETWEEN DATE '1900-01-01' AND DATE '4712-12-31' AS date_range,
           column_name LIKE '%name' AND length(text) NOT BETWEEN 1 AND 150 AS length,
           NOT CASE WHEN column_name LIKE '%name' THEN regexp_full_match(text, '[A-Za-z[:space:].-]+')
                    WHEN column_name = 'employee_number' THEN regexp_full_match(text, '[A-Z0-9]+')
                    WHEN column_name = 'postal_code' THEN regexp_full_match(text, '[A-Z0-9[:space:]-]+') END AS pattern,
           NOT CASE column_name WHEN 'sex' THEN text IN ('M', 'F', 'X')
                                WHEN 'address_type' THEN text IN ('HOME', 'WORK', 'MAILING') END AS allowed_values
    FROM cells
)
SELECT table_name, row_key, column_name, rule_name, text AS failing_value
FROM judged UNPIVOT (broken FOR rule_name IN (not_null, date_range, length, pattern, allowed_values))
WHERE broken
