-- uses: worker_periods
SELECT table_name, count(row_key) AS total_records,
       count(*) FILTER (starts > ends) AS invalid_date_range,
       count(*) FILTER (starts > DATE '2025-01-15') AS future_start_date,
       count(*) FILTER (ends < DATE '2025-01-15') AS expired_records
FROM unnest(['workers', 'addresses', 'assignments', 'communications']) AS names (table_name)
LEFT JOIN worker_periods USING (table_name)
GROUP BY ALL
