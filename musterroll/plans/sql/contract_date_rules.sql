-- uses: worker_cells, real_dates, worker_periods
WITH dates AS (
    SELECT * FROM worker_cells LEFT JOIN real_dates USING (text)
    WHERE column_name IN ('birth_date', 'effective_from', 'effective_to') AND text IS NOT NULL
)
SELECT table_name, row_key, column_name, 'date_format' AS rule_name, text AS failing_value FROM dates WHERE day IS NULL
UNION ALL
SELECT table_name, row_key, column_name, 'date_range', text
FROM dates
WHERE day NOT BETWEEN DATE '1900-01-01' AND if(column_name = 'birth_date', DATE '2025-01-15', DATE '2099-12-31')
UNION ALL
SELECT table_name, row_key, 'effective_to', 'date_order', ends::VARCHAR FROM worker_periods WHERE ends < starts
