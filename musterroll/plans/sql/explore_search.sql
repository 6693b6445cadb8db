SELECT address_id, person_id, address_line1, town_or_city, postal_code, count(*) OVER () AS total_matches
FROM per_addresses
WHERE contains(lower(address_line1), 'flat')
ORDER BY address_id
LIMIT 50
