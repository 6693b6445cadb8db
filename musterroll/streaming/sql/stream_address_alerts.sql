-- uses: address_tests
SELECT last_update_date::DATE AS entry_date, count(*) AS address_count,
       count(*) FILTER (bad_postcode) AS invalid_postcodes,
       count(*) FILTER (house_number IS NULL) AS missing_house_numbers,
       (20000 * count(house_number) FILTER (NOT bad_postcode) // count(*) + 1) // 2 / 100 AS quality_score,
       quality_score < 70 AS is_alert
FROM address_tests
WHERE country = 'GB' AND last_update_date IS NOT NULL
GROUP BY entry_date
