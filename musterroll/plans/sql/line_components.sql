-- The parts of every home and site address line.
SELECT line,
       nullif(regexp_extract(line, '^[0-9]+[A-Za-z]*'), '') AS main_building_number,
       nullif(regexp_extract(line, '(?i:APT|FL|UNIT|SUITE|FLAT)[[:space:]]*[0-9]+[A-Za-z]*'), '')
           AS sub_building_number,
       nullif(trim(regexp_replace(regexp_replace(line, '^[0-9]+[A-Za-z]*[[:space:]]*', ''),
                   '(?i:APT|FL|UNIT|SUITE|FLAT)[[:space:]]*[0-9]+[A-Za-z]*[[:space:]]*', '', 'g'), ' '), '')
           AS street_name
FROM (SELECT address_line1 AS line FROM per_addresses UNION SELECT street_address FROM hr_departments)
