-- uses: pay_figures
WITH points AS (
    SELECT a.column_name AS column_a, b.column_name AS column_b, a.figure AS x, b.figure AS y
    FROM pay_figures a JOIN pay_figures b USING (employee_id)
), ranked AS (
    SELECT *, rank() OVER by_x + count(*) OVER by_x AS x_rank, rank() OVER by_y + count(*) OVER by_y AS y_rank
    FROM points
    WINDOW by_x AS (PARTITION BY column_a, column_b ORDER BY x), by_y AS (PARTITION BY column_a, column_b ORDER BY y)
)
SELECT column_a, column_b, count(x) AS pair_count,
       if(min(x) < max(x) AND min(y) < max(y), corr(x, y), NULL) AS pearson,
       if(min(x) < max(x) AND min(y) < max(y), corr(x_rank, y_rank), NULL) AS spearman
FROM (VALUES ('commission_pct', 'salary'), ('commission_pct', 'service_days'), ('salary', 'service_days'))
    AS pairs (column_a, column_b)
LEFT JOIN ranked USING (column_a, column_b)
GROUP BY column_a, column_b
