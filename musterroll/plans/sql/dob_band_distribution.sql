-- uses: dob_validation
SELECT age_group, min(age_years) // 10 AS band_order, count(*) AS employee_count,
       (20000 * count(*) // sum(count(*)) OVER () + 1) // 2 / 100 AS percentage
FROM dob_validation
WHERE age_group IS NOT NULL
GROUP BY age_group
