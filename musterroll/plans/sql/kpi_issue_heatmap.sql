-- uses: scored_review
SELECT person_types, validation_comments, count(*) AS issue_count FROM scored_review WHERE issues > 0 GROUP BY ALL
