-- The status of every birth date on every review date.
-- uses: review_dates
SELECT *,
       CASE WHEN year(date_of_birth) NOT BETWEEN 1900 AND year(today) THEN 'INVALID'
            WHEN date_of_birth > today THEN 'FUTURE'
            WHEN date_of_birth + INTERVAL 16 YEAR > today THEN 'WARNING'
            WHEN date_of_birth + INTERVAL 118 YEAR <= today THEN 'CENTURY_ERROR'
            WHEN date_of_birth + INTERVAL 110 YEAR < today THEN 'IMPLAUSIBLE'
            WHEN date_of_birth + INTERVAL 67 YEAR < today THEN 'SENIOR'
            WHEN effective_start_date < date_of_birth THEN 'CROSS_ERROR'
            WHEN effective_start_date < date_of_birth + INTERVAL 16 YEAR THEN 'CROSS_WARNING'
            ELSE 'VALID' END AS status
FROM per_all_people_f JOIN review_dates ON date_of_birth IS NOT NULL
