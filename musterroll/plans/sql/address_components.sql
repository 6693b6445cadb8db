-- uses: line_components
SELECT address_id, main_building_number, sub_building_number, street_name
FROM per_addresses LEFT JOIN line_components ON line = address_line1
