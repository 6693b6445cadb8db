WITH all_rows (table_name, record_id, starts, ends, keyed_in) AS (
    SELECT 'per_all_people_f', person_id, effective_start_date, effective_end_date, last_update_date
    FROM per_all_people_f
    UNION
    SELECT 'per_all_assignments_f', assignment_id, effective_start_date, effective_end_date, last_update_date
    FROM per_all_assignments_f
), versions AS (
    SELECT * FROM all_rows
    QUALIFY starts <= ends AND keyed_in = max(keyed_in) OVER (PARTITION BY table_name, record_id, starts)
), followers AS (
    SELECT table_name, record_id, this.starts, this.ends, max(earlier.ends) AS reached
    FROM versions this JOIN versions earlier USING (table_name, record_id)
    WHERE earlier.starts < this.starts
    GROUP BY ALL
)
SELECT table_name, record_id, 'GAP' AS break_type, reached + 1 AS first_day, starts - 1 AS last_day
FROM followers WHERE starts > reached + 1
UNION ALL
SELECT table_name, record_id, 'OVERLAP', starts, least(ends, reached) FROM followers WHERE starts <= reached
