-- uses: address_assessment
WITH counts AS (
    SELECT town_or_city, count(*) AS assessed_count,
           count(*) FILTER (postal_code_status = 'Valid') AS valid_count,
           count(*) FILTER (postal_code_status = 'Invalid') AS invalid_count,
           count(*) FILTER (missing_house_number = 'Yes') AS missing_number_count,
           count(*) FILTER (missing_house_number = 'No') AS has_number_count
    FROM address_assessment
    GROUP BY ALL
)
SELECT *, ((200 * COLUMNS('^(.*valid|.*number)_count$') // assessed_count + 1) // 2)::INTEGER AS '\1_percentage'
FROM counts
