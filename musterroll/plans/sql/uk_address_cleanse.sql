-- uses: address_tests
WITH cleaned AS (
    SELECT address_id, person_id, address_line3, region_1, region_2, primary_flag, postal_code AS stored_code,
           list_transform([address_line1, address_line2, town_or_city], lambda line: nullif(
               CASE WHEN regexp_matches(line, '^ | $|  ')
                    THEN trim(regexp_replace(line, '[[:space:]]{2,}', ' ', 'g'), ' ') ELSE line END, '')) AS lines,
           CASE WHEN code_fits THEN code
                WHEN regexp_full_match(code, '[A-Z]{1,2}[0-9][A-Z0-9]?[0-9][A-Z]{2}')
                THEN left(code, -3) || ' ' || right(code, 3) END AS repaired
    FROM address_tests
    WHERE country = 'GB'
)
SELECT address_id, person_id, lines[1] AS address_line1, lines[2] AS address_line2, address_line3,
       lines[3] AS town_or_city,
       CASE WHEN region_1 IN ('London', 'LONDON', 'G London', 'G. London', 'Greater London Area') THEN 'Greater London'
            WHEN region_1 IN ('W. Yorkshire', 'W Yorkshire', 'WEST YORKSHIRE', 'W.Yorkshire') THEN 'West Yorkshire'
            WHEN region_1 IN ('Lancs', 'LANCS', 'Lancs.', 'LANCASHIRE') THEN 'Lancashire'
            ELSE region_1 END AS region_1,
       region_2, coalesce(repaired, stored_code) AS postal_code, primary_flag,
       CASE WHEN repaired IS NULL AND stored_code IS NOT NULL THEN 'N' ELSE 'Y' END AS is_valid_uk_postcode,
       CASE WHEN lines[1] IS NULL OR lines[3] IS NULL OR repaired IS NULL THEN 'N' ELSE 'Y' END AS is_complete
FROM cleaned
