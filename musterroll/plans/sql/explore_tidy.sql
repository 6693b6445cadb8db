SELECT DISTINCT *
FROM (SELECT person_id AS employee_id, first_name AS given_name, last_name AS family_name, sex, date_of_birth
      FROM per_all_people_f
      WHERE current_employee_flag = 'Y')
WHERE COLUMNS(*) IS NOT NULL
