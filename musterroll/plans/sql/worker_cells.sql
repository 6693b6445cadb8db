-- Every cell of the four worker tables.
SELECT 'workers' AS table_name, * FROM (SELECT unique_id AS row_key, * FROM workers)
    UNPIVOT INCLUDE NULLS (text FOR column_name IN (COLUMNS(* EXCLUDE row_key)))
UNION ALL
SELECT 'addresses', * FROM (SELECT unique_id AS row_key, * FROM addresses)
    UNPIVOT INCLUDE NULLS (text FOR column_name IN (COLUMNS(* EXCLUDE row_key)))
UNION ALL
SELECT 'assignments', * FROM (SELECT unique_id AS row_key, * FROM assignments)
    UNPIVOT INCLUDE NULLS (text FOR column_name IN (COLUMNS(* EXCLUDE row_key)))
UNION ALL
SELECT 'communications', * FROM (SELECT unique_id AS row_key, * FROM communications)
    UNPIVOT INCLUDE NULLS (text FOR column_name IN (COLUMNS(* EXCLUDE row_key)))
