-- The effective dates of every row of the four worker tables.
-- uses: worker_cells, real_dates
SELECT table_name, row_key,
       max(day) FILTER (column_name = 'effective_from') AS starts,
       max(day) FILTER (column_name = 'effective_to') AS ends
FROM worker_cells LEFT JOIN real_dates USING (text)
GROUP BY ALL
