-- uses: address_tests, current_employees
SELECT address_id, person_id,
       row_number() OVER (ORDER BY last_update_date DESC NULLS FIRST, address_id) AS row_number,
       nullif(array_to_string([trim(part, ' ')
           FOR part IN [address_line1, address_line2, address_line3, town_or_city, postal_code]
           IF trim(part, ' ') <> ''], ' '), '') AS full_address,
       town_or_city, postal_code, house_number,
       CASE WHEN house_number IS NULL THEN 'Yes' ELSE 'No' END AS missing_house_number,
       CASE WHEN bad_postcode THEN 'Invalid' ELSE 'Valid' END AS postal_code_status,
       CASE WHEN primary_flag = 'Y' THEN 'Primary' ELSE 'Secondary' END AS address_status,
       date_from, date_to
FROM address_tests
WHERE coalesce(date_to > DATE '2025-01-15', true) AND person_id IN (SELECT person_id FROM current_employees)
