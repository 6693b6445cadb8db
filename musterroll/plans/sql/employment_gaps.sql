-- A gap opens on the day after an end that no spell covers, and closes at the next start.
WITH spells AS (
    SELECT DISTINCT person_id, effective_start_date AS starts, effective_end_date AS ends
    FROM per_all_assignments_f
    WHERE primary_flag = 'Y' AND effective_start_date <= effective_end_date
), openings AS (
    SELECT DISTINCT person_id, ends + 1 AS gap_start
    FROM spells this
    WHERE NOT EXISTS (SELECT 1 FROM spells WHERE person_id = this.person_id AND this.ends + 1 BETWEEN starts AND ends)
)
SELECT person_id, gap_start, min(starts) - 1 AS gap_end, (min(starts) - gap_start)::INTEGER AS gap_days
FROM openings JOIN spells USING (person_id)
WHERE starts > gap_start
GROUP BY person_id, gap_start
