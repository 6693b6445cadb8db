SELECT child.unique_id AS contact_unique_id, first_name, last_name, contact_type, contact_value, primary_flag
FROM communications child JOIN workers ON workers.unique_id = worker_unique_id
