-- uses: worker_cells
WITH cells AS (
    SELECT table_name, column_name, text FROM worker_cells
    UNION ALL
    SELECT 'per_all_people_f', * FROM (SELECT COLUMNS('.*')::VARCHAR AS '\0' FROM per_all_people_f)
        UNPIVOT INCLUDE NULLS (text FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'employees', * FROM (SELECT COLUMNS('.*')::VARCHAR AS '\0' FROM employees)
        UNPIVOT INCLUDE NULLS (text FOR column_name IN (COLUMNS(*)))
), declared (table_name, place, column_name, kind) AS (
    SELECT 'workers', row_number() OVER (), column_name, column_type FROM (DESCRIBE workers)
    UNION ALL SELECT 'addresses', row_number() OVER (), column_name, column_type FROM (DESCRIBE addresses)
    UNION ALL SELECT 'assignments', row_number() OVER (), column_name, column_type FROM (DESCRIBE assignments)
    UNION ALL SELECT 'communications', row_number() OVER (), column_name, column_type FROM (DESCRIBE communications)
    UNION ALL SELECT 'per_all_people_f', row_number() OVER (), column_name, column_type FROM (DESCRIBE per_all_people_f)
    UNION ALL SELECT 'employees', row_number() OVER (), column_name, column_type FROM (DESCRIBE employees)
), measured AS (
    SELECT declared.*, cells.column_name AS cell, text, if(kind = 'VARCHAR', length(text), NULL)::INTEGER AS size
    FROM declared LEFT JOIN cells USING (table_name, column_name)
)
SELECT table_name, column_name, place::INTEGER AS ordinal_position,
       CASE kind WHEN 'VARCHAR' THEN 'string' WHEN 'TIMESTAMP' THEN 'timestamp_ntz' ELSE lower(kind) END AS data_type,
       count(cell) AS total_rows, count(cell) - count(text) AS null_count,
       (20000 * null_count // nullif(total_rows, 0) + 1) // 2 / 100 AS null_percentage,
       count(DISTINCT text) AS distinct_count,
       min(size) AS min_length, avg(size) AS mean_length, median(size) AS median_length, max(size) AS max_length
FROM measured
GROUP BY table_name, column_name, place, kind
