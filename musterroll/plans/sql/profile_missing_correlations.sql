WITH cells AS (
    SELECT *
    FROM (SELECT address_id AS row_key, (COLUMNS('.*') IS NULL)::INTEGER AS '\0' FROM per_addresses)
    UNPIVOT (missing FOR name IN (COLUMNS(* EXCLUDE row_key)))
    QUALIFY count(DISTINCT missing) OVER (PARTITION BY name) = 2
)
SELECT a.name AS column_a, b.name AS column_b, sum(a.missing * b.missing)::BIGINT AS both_missing,
       corr(a.missing, b.missing) AS correlation
FROM cells a JOIN cells b USING (row_key)
WHERE a.name < b.name
GROUP BY ALL
