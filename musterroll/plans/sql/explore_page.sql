WITH numbered AS (
    SELECT row_number() OVER (ORDER BY person_id, effective_start_date NULLS LAST, last_update_date) AS emp_rn,
           person_id, effective_start_date, first_name, middle_names, last_name
    FROM per_all_people_f
), slices AS (
    SELECT unnest(['head', 'offset', 'middle', 'tail']) AS slice_name,
           unnest([0, 11, count(*) // 2, count(*) - 5]) AS skipped
    FROM per_all_people_f
)
SELECT slice_name, numbered.* FROM slices JOIN numbered ON emp_rn - skipped BETWEEN 1 AND 5
