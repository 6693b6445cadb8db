SELECT *
FROM (SELECT COLUMNS('.*') AS 'workers_\0' FROM workers)
LEFT JOIN (SELECT COLUMNS('.*') AS 'addresses_\0' FROM addresses) ON addresses_worker_unique_id = workers_unique_id
LEFT JOIN (SELECT COLUMNS('.*') AS 'assignments_\0' FROM assignments)
    ON assignments_worker_unique_id = workers_unique_id
