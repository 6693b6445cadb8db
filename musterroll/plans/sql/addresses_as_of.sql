-- uses: active_workers_as_of
SELECT address_id, person_id, address_type, address_line1, town_or_city, postal_code, country
FROM per_addresses SEMI JOIN active_workers_as_of USING (person_id)
WHERE DATE '2025-01-15' BETWEEN date_from AND coalesce(date_to, 'infinity')
