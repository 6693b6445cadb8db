-- uses: nino_validation, email_validation
WITH RECURSIVE holdings AS (
    SELECT *
    FROM (SELECT person_id, national_identifier AS held FROM nino_validation WHERE nino_validation_status = 'VALID'
          UNION
          SELECT person_id, email_address FROM email_validation SEMI JOIN per_all_people_f USING (person_id)
          WHERE is_valid_format = 'Y' AND email_address IS NOT NULL)
    QUALIFY count(*) OVER (PARTITION BY held) BETWEEN 2 AND 10
), links AS (
    SELECT DISTINCT one.person_id AS here, other.person_id AS there FROM holdings one JOIN holdings other USING (held)
), reached (person_id, other_id) AS (
    SELECT here, there FROM links
    UNION
    SELECT person_id, there FROM reached JOIN links ON here = other_id
)
SELECT person_id, min(other_id) AS cluster_id, count(*) AS cluster_size FROM reached GROUP BY ALL
