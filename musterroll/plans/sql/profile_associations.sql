WITH codes AS (
    SELECT row_key, name, code
    FROM (SELECT row_number() OVER () AS row_key, COLUMNS('.*')::VARCHAR AS '\0' FROM per_all_assignments_f)
    UNPIVOT (code FOR name IN (assignment_status_type_id, assignment_type, business_group_id, grade_id, job_id,
                               location_id, primary_flag))
), names AS (
    SELECT unnest(['assignment_status_type_id', 'assignment_type', 'business_group_id', 'grade_id', 'job_id',
                   'location_id', 'primary_flag']) AS name
), observed AS (
    SELECT a.name AS column_a, b.name AS column_b, a.code AS x, b.code AS y, count(*) AS seen
    FROM codes a JOIN codes b USING (row_key)
    WHERE a.name < b.name
    GROUP BY ALL
), grid AS (
    SELECT column_a, column_b, x, y, coalesce(seen, 0) AS seen,
           x_rows * y_rows / sum(seen) OVER (PARTITION BY column_a, column_b) AS expected
    FROM (SELECT column_a, column_b, x, sum(seen) AS x_rows FROM observed GROUP BY ALL)
    JOIN (SELECT column_a, column_b, y, sum(seen) AS y_rows FROM observed GROUP BY ALL) USING (column_a, column_b)
    LEFT JOIN observed USING (column_a, column_b, x, y)
)
SELECT column_a, column_b, coalesce(sum(seen), 0)::BIGINT AS pair_count,
       if(least(count(DISTINCT x), count(DISTINCT y)) > 1, sum((seen - expected) ** 2 / expected), NULL) AS chi_square,
       sqrt(chi_square / (pair_count * (least(count(DISTINCT x), count(DISTINCT y)) - 1))) AS cramers_v
FROM (SELECT a.name AS column_a, b.name AS column_b FROM names a JOIN names b ON a.name < b.name)
LEFT JOIN grid USING (column_a, column_b)
GROUP BY column_a, column_b
