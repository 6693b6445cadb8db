-- The texts of the worker tables that are real dates, and the age of someone born on each.
-- uses: worker_cells
SELECT DISTINCT text, try_cast(text AS DATE) AS day, date_sub('year', day, DATE '2025-01-15')::INTEGER AS age
FROM worker_cells
WHERE regexp_full_match(text, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND text >= '0001' AND try_cast(text AS DATE) IS NOT NULL
