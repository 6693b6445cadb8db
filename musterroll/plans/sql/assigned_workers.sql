-- One row for each unexpired assignment of a known worker.
-- uses: unexpired_ends
SELECT department_id, workers.*
FROM (FROM assignments SEMI JOIN unexpired_ends USING (effective_to))
JOIN workers ON workers.unique_id = worker_unique_id
