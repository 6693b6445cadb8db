WITH all_rows (table_name, names, fields) AS (
    SELECT 'per_all_people_f', struct_keys(whole), [UNPACK(COLUMNS(*)::VARCHAR)] FROM per_all_people_f whole
    UNION ALL
    SELECT 'per_addresses', struct_keys(whole), [UNPACK(COLUMNS(*)::VARCHAR)] FROM per_addresses whole
), patterns AS (
    SELECT table_name, list_where(names, [field IS NULL FOR field IN fields]) AS missing FROM all_rows
)
SELECT table_name, coalesce(array_to_string(missing, ','), '') AS missing_columns,
       len(missing)::INTEGER AS missing_count, count(*) AS row_count,
       (20000 * count(*) // sum(count(*)) OVER (PARTITION BY table_name) + 1) // 2 / 100 AS percentage
FROM patterns
GROUP BY table_name, missing
