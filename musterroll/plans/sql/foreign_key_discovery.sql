WITH typed_cells (table_name, first_column, column_name, cell) AS (
    SELECT 'per_all_people_f', 'person_id', * FROM (
        UNPIVOT (SELECT [typeof(COLUMNS(*)), COLUMNS(*)::VARCHAR] AS '\0' FROM per_all_people_f) ON COLUMNS(*))
    UNION ALL
    SELECT 'per_all_assignments_f', 'assignment_id', * FROM (
        UNPIVOT (SELECT [typeof(COLUMNS(*)), COLUMNS(*)::VARCHAR] AS '\0' FROM per_all_assignments_f) ON COLUMNS(*))
    UNION ALL
    SELECT 'per_addresses', 'address_id', * FROM (
        UNPIVOT (SELECT [typeof(COLUMNS(*)), COLUMNS(*)::VARCHAR] AS '\0' FROM per_addresses) ON COLUMNS(*))
    UNION ALL
    SELECT 'per_email_addresses', 'email_address_id', * FROM (
        UNPIVOT (SELECT [typeof(COLUMNS(*)), COLUMNS(*)::VARCHAR] AS '\0' FROM per_email_addresses) ON COLUMNS(*))
    UNION ALL
    SELECT 'per_person_type_usages_f', 'person_id', * FROM (
        UNPIVOT (SELECT [typeof(COLUMNS(*)), COLUMNS(*)::VARCHAR] AS '\0' FROM per_person_type_usages_f) ON COLUMNS(*))
    UNION ALL
    SELECT 'employees', 'employee_id', * FROM (
        UNPIVOT (SELECT [typeof(COLUMNS(*)), COLUMNS(*)::VARCHAR] AS '\0' FROM employees) ON COLUMNS(*))
    UNION ALL
    SELECT 'per_jobs', 'job_id', * FROM (
        UNPIVOT (SELECT [typeof(COLUMNS(*)), COLUMNS(*)::VARCHAR] AS '\0' FROM per_jobs) ON COLUMNS(*))
    UNION ALL
    SELECT 'hr_departments', 'organization_id', * FROM (
        UNPIVOT (SELECT [typeof(COLUMNS(*)), COLUMNS(*)::VARCHAR] AS '\0' FROM hr_departments) ON COLUMNS(*))
    UNION ALL
    SELECT 'workers', 'unique_id', * FROM (
        UNPIVOT (SELECT [typeof(COLUMNS(*)), COLUMNS(*)::VARCHAR] AS '\0' FROM workers) ON COLUMNS(*))
    UNION ALL
    SELECT 'addresses', 'unique_id', * FROM (
        UNPIVOT (SELECT [typeof(COLUMNS(*)), COLUMNS(*)::VARCHAR] AS '\0' FROM addresses) ON COLUMNS(*))
    UNION ALL
    SELECT 'assignments', 'unique_id', * FROM (
        UNPIVOT (SELECT [typeof(COLUMNS(*)), COLUMNS(*)::VARCHAR] AS '\0' FROM assignments) ON COLUMNS(*))
    UNION ALL
    SELECT 'communications', 'unique_id', * FROM (
        UNPIVOT (SELECT [typeof(COLUMNS(*)), COLUMNS(*)::VARCHAR] AS '\0' FROM communications) ON COLUMNS(*))
), counted AS MATERIALIZED (
    SELECT table_name, first_column, column_name, cell[1] AS kind, cell[2] AS held, count(*) AS holders
    FROM typed_cells
    WHERE kind IN ('BIGINT', 'VARCHAR')
    GROUP BY ALL
), described AS MATERIALIZED (
    SELECT *, count(held) OVER own AS value_count, sum(holders) FILTER (held IS NOT NULL) OVER own AS row_count,
           column_name = first_column OR bool_and(held IS NOT NULL AND holders = 1) OVER own AS is_key
    FROM counted
    WINDOW own AS (PARTITION BY table_name, column_name)
), links AS (
    SELECT child.table_name AS child_table, child.column_name AS child_column,
           parent.table_name AS parent_table, parent.column_name AS parent_column,
           child.value_count AS child_values, parent.value_count AS parent_values, count(*) AS matched_values,
           child.row_count::BIGINT AS child_rows, (max(child.row_count) - sum(child.holders))::BIGINT AS orphan_rows
    FROM described child JOIN described parent USING (kind, held)
    WHERE parent.is_key AND (child.table_name, child.column_name) <> (parent.table_name, parent.column_name)
    GROUP BY ALL
)
SELECT *, (20000 * orphan_rows // child_rows + 1) // 2 / 100 AS orphan_percentage,
       row_number() OVER (PARTITION BY child_table, child_column
                          ORDER BY matched_values DESC, parent_values, parent_table, parent_column) = 1 AS is_best
FROM links
WHERE 100 * matched_values >= 90 * child_values
