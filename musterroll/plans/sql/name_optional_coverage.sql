SELECT count(*) AS total_records,
       count(*) FILTER (regexp_matches(middle_names, '[^ ]')) AS with_middle_names,
       count(*) FILTER (regexp_matches(known_as, '[^ ]')) AS with_known_as
FROM per_all_people_f
