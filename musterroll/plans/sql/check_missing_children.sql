SELECT *
FROM (SELECT unique_id, first_name, last_name,
             (SELECT count(DISTINCT address_type) FROM addresses WHERE worker_unique_id = workers.unique_id)
                 AS address_count,
             (SELECT count(DISTINCT contact_type) FROM communications WHERE worker_unique_id = workers.unique_id)
                 AS contact_count,
             (SELECT count(DISTINCT assignment_number) FROM assignments WHERE worker_unique_id = workers.unique_id)
                 AS assignment_count
      FROM workers)
WHERE 0 IN (address_count, contact_count, assignment_count)
