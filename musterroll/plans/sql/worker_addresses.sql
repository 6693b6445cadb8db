SELECT child.unique_id AS address_unique_id, first_name, last_name, address_type, address_line1, city, state, country
FROM addresses child JOIN workers ON workers.unique_id = worker_unique_id
