-- The version from which the review takes each current employee's details.
-- uses: current_employees
SELECT DISTINCT ON (person_id) *
FROM current_employees
ORDER BY person_id, effective_start_date DESC, last_update_date DESC
