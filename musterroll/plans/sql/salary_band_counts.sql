SELECT salary_category, band_order, count(salary) AS employee_count
FROM (VALUES ('Low', 1, 0, 50000), ('Medium', 2, 50000, 80000),
             ('High', 3, 80000, 120000), ('Very High', 4, 120000, NULL))
    AS bands (salary_category, band_order, above, up_to)
LEFT JOIN employees ON salary > above AND coalesce(salary <= up_to, true)
GROUP BY ALL
