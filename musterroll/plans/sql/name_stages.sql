-- Each name as stored, in proper case, and fully cleaned.
WITH cased AS (
    SELECT *,
           nullif(array_to_string(list_transform(
               regexp_extract_all(trim(COLUMNS('^(.*_names?|known_as)$'), ' '), '[\pL\pN]+|[^\pL\pN]+'),
               lambda run: upper(run[1]) || lower(run[2:])), ''), '') AS 'cased_\1'
    FROM per_all_people_f
), spaced AS (
    SELECT *, regexp_replace(COLUMNS('^cased_(.*_names?)$'), '[[:space:]]{2,}', ' ', 'g') AS 'spaced_\1' FROM cased
), closed AS (
    SELECT *, regexp_replace(spaced_last_name, '[[:space:]]*([-''])[[:space:]]*', '\1', 'g') AS surname FROM spaced
)
SELECT *,
       CASE WHEN regexp_matches(surname, '^Mc[a-z]') THEN 'Mc' || upper(surname[3]) || surname[4:]
            WHEN regexp_matches(surname, '^Mac[a-z]') THEN 'Mac' || upper(surname[4]) || surname[5:]
            ELSE surname END AS clean_last_name
FROM closed
