WITH versions AS (
    SELECT DISTINCT ON (person_id, effective_start_date) *
    FROM per_all_people_f
    WHERE effective_start_date IS NOT NULL
    ORDER BY person_id, effective_start_date, last_update_date DESC
), fields AS (
    SELECT person_id, effective_start_date AS changed_on,
           unnest(['last_name', 'national_identifier', 'date_of_birth']) AS field_name,
           unnest([last_name, national_identifier, date_of_birth::VARCHAR]) AS new_value
    FROM versions
), comparable AS (
    SELECT *, translate(coalesce(new_value, ''), 'abcdefghijklmnopqrstuvwxyz ', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ') AS essence
    FROM fields
)
SELECT person_id, changed_on, field_name, lag(new_value) OVER history AS old_value, new_value
FROM comparable
WINDOW history AS (PARTITION BY person_id, field_name ORDER BY changed_on)
QUALIFY essence <> lag(essence) OVER history
