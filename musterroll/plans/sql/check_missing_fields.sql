WITH required (table_name, total_records, column_name, filled) AS (
    SELECT 'workers', count(*), unnest(['first_name', 'last_name', 'employee_number']),
           unnest([count(first_name), count(last_name), count(employee_number)])
    FROM workers
    UNION ALL
    SELECT 'addresses', count(*), unnest(['address_line1', 'city', 'country']),
           unnest([count(address_line1), count(city), count(country)])
    FROM addresses
)
SELECT table_name, column_name, total_records, total_records - filled AS missing_count FROM required
