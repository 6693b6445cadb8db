SELECT 'addresses' AS table_name, count(*) AS orphaned_count
FROM addresses ANTI JOIN workers ON workers.unique_id = worker_unique_id
UNION ALL
SELECT 'assignments', count(*) FROM assignments ANTI JOIN workers ON workers.unique_id = worker_unique_id
UNION ALL
SELECT 'communications', count(*) FROM communications ANTI JOIN workers ON workers.unique_id = worker_unique_id
