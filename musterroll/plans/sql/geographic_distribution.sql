SELECT country, state, count(DISTINCT worker_unique_id) AS worker_count, count(*) AS address_count
FROM addresses
GROUP BY ALL
