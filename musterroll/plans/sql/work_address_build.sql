-- uses: line_components
SELECT employee_id AS person_id, employee_id AS address_id, 'WORK' AS address_type,
       nullif(concat_ws(', ', nullif(concat_ws(' ', main_building_number, street_name), ''), sub_building_number,
                        nullif(concat_ws(' ', nullif(city, ''), nullif(postal_code, '')), ''),
                        nullif(country_name, '')), '') AS full_address,
       main_building_number, sub_building_number, street_name, city AS town_and_city, state_province AS state,
       postal_code AS post_code, country_name AS country, 'Y' AS is_valid, 'Y' AS is_active
FROM employees
JOIN hr_departments ON organization_id = department_id AND location_id IS NOT NULL
LEFT JOIN line_components ON line = street_address
