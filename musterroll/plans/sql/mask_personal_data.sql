SELECT person_id, effective_start_date, employee_number, masks[1] AS masked_first_name,
       masks[2] AS masked_middle_name, masks[3] AS masked_last_name, masks[4] AS masked_known_as
FROM (SELECT *, [nullif(name[1] || repeat('*', length(name) - 1), '')
                    FOR name IN [first_name, middle_names, last_name, known_as]] AS masks
      FROM per_all_people_f)
