-- uses: work_address_build, address_assessment
WITH built AS (
    SELECT person_id, street_address, unnest(['ADDRESS_LINE1', 'SUB_BUILDING']) AS field_name,
           unnest([nullif(concat_ws(' ', main_building_number, street_name), ''), sub_building_number]) AS result
    FROM work_address_build
    JOIN employees ON employee_id = person_id
    JOIN hr_departments ON organization_id = department_id
)
SELECT 'EMPLOYEE_ADDRESS' AS record_type, person_id AS record_id, field_name,
       'ADDRESS_STANDARDIZATION' AS transformation_name, 'TRANSFORM' AS operation_type,
       street_address AS original_value, result AS transformed_value, 'SUCCESS' AS status
FROM built
WHERE field_name = 'ADDRESS_LINE1' OR result IS NOT NULL
UNION ALL
SELECT 'ADDRESS', address_id, 'POSTAL_CODE', 'ADDRESS_VALIDATION', 'VALIDATE', postal_code, 'Invalid', 'SUCCESS'
FROM address_assessment
WHERE postal_code_status = 'Invalid'
