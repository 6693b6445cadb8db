-- uses: scored_review
SELECT person_id, row_number() OVER (ORDER BY issues DESC, person_id) AS priority_rank, person_types,
       issues AS total_issues, validation_comments
FROM scored_review
WHERE issues > 0
