-- uses: real_dates
SELECT child.unique_id AS assignment_unique_id, first_name, last_name, assignment_number, position_id, department_id,
       location_id, starts.day AS effective_from, ends.day AS effective_to
FROM assignments child
JOIN workers ON workers.unique_id = worker_unique_id
LEFT JOIN real_dates starts ON starts.text = child.effective_from
LEFT JOIN real_dates ends ON ends.text = child.effective_to
