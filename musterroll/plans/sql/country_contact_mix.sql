-- uses: unexpired_ends
SELECT country, contact_type, count(*) AS contact_count,
       (20000 * count(*) // sum(count(*)) OVER (PARTITION BY country) + 1) // 2 / 100 AS percentage
FROM (FROM addresses SEMI JOIN unexpired_ends USING (effective_to))
JOIN (FROM communications SEMI JOIN unexpired_ends USING (effective_to)) USING (worker_unique_id)
GROUP BY country, contact_type
