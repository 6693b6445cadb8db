WITH cells AS (
    SELECT 'per_all_people_f' AS table_name, column_name, column_value
    FROM per_all_people_f UNPIVOT (column_value FOR column_name IN (employee_number, first_name, middle_names,
                                   last_name, known_as, suffix, sex, national_identifier, current_employee_flag))
    UNION ALL
    SELECT 'per_addresses', column_name, column_value
    FROM per_addresses UNPIVOT (column_value FOR column_name IN (address_type, address_line1, address_line2,
                                address_line3, town_or_city, region_1, region_2, postal_code, country, primary_flag))
)
SELECT table_name, column_name,
       (row_number() OVER (PARTITION BY table_name, column_name ORDER BY count(*) DESC, column_value))::INTEGER
           AS value_rank,
       column_value, count(*) AS value_count,
       (20000 * count(*) // sum(count(*)) OVER (PARTITION BY table_name, column_name) + 1) // 2 / 100 AS percentage
FROM cells
GROUP BY table_name, column_name, column_value
QUALIFY value_rank <= 10
