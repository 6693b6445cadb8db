-- Every address with the outcome of the tests on its raw postcode and first line.
SELECT *,
       translate(trim(postal_code, ' '), 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ') AS code,
       regexp_full_match(code, 'GIR 0AA|([A-Z][0-9]{1,2}|[A-Z][A-HJ-Y][0-9]{1,2}|[A-Z][0-9][A-Z]'
                               || '|[A-Z][A-HJ-Y][0-9]?[A-Z]) [0-9][A-Z]{2}') AS code_fits,
       coalesce(NOT code_fits OR length(code) < length(postal_code), false) AS bad_postcode,
       nullif(regexp_extract(address_line1, '^[0-9]+'), '') AS house_number
FROM per_addresses
