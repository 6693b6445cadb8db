SELECT 'addresses' AS table_name, count(*) AS row_count, count(DISTINCT worker_unique_id) AS distinct_parents,
       'address_type' AS column_name, count(DISTINCT address_type) AS distinct_values
FROM addresses
UNION ALL
SELECT 'assignments', count(*), count(DISTINCT worker_unique_id), 'assignment_number', count(DISTINCT assignment_number)
FROM assignments
UNION ALL
SELECT 'communications', count(*), count(DISTINCT worker_unique_id), 'contact_type', count(DISTINCT contact_type)
FROM communications
