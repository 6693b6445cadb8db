SELECT person_id, effective_start_date, employee_number,
       nullif(trim(first_name, ' '), '') AS first_name,
       nullif(trim(middle_names, ' '), '') AS middle_names,
       nullif(trim(last_name, ' '), '') AS last_name,
       known_as, date_of_birth, national_identifier,
       CASE WHEN suffix <> '' AND NOT regexp_matches(suffix, '[0-9 ]') THEN suffix END AS suffix
FROM per_all_people_f
