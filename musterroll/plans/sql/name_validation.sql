-- uses: name_stages
SELECT person_id, effective_start_date, employee_number,
       spaced_first_name AS first_name, spaced_middle_names AS middle_names,
       clean_last_name AS last_name, cased_known_as AS known_as,
       CASE WHEN cased_known_as IS NULL
              OR lower(cased_known_as) IN (lower(spaced_first_name), lower(spaced_first_name[1] || clean_last_name))
            THEN 'N' ELSE 'Y' END AS has_name_inconsistency,
       CASE WHEN spaced_first_name IS NULL OR clean_last_name IS NULL THEN 'Y' ELSE 'N' END AS has_missing_required
FROM name_stages
