-- uses: scored_review
SELECT person_types, count(*) AS total_records, count(*) FILTER (issues > 0) AS issue_count,
       (20000 * issue_count // nullif(sum(issue_count) OVER (), 0) + 1) // 2 / 100 AS issue_share,
       count(nullif(COLUMNS('^has_(.*_issues)$'), 'N')) AS '\1',
       sum(issues)::BIGINT AS total_issues,
       (20000 * name_issues // count(*) + 1) // 2 / 100 AS name_issue_rate,
       (20000 * email_issues // count(*) + 1) // 2 / 100 AS email_issue_rate
FROM scored_review
GROUP BY person_types
