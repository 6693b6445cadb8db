-- uses: dq_review_history
SELECT creation_date AS validation_date, count(*) AS total_records,
       count(*) FILTER (total_issues > 0) AS records_with_issues,
       (20000 * count(*) FILTER (total_issues = 0) // count(*) + 1) // 2 / 100 AS overall_quality_score,
       count(nullif(COLUMNS('^has_(.*_issues)$'), 'N')) AS '\1',
       (sum(records_with_issues) OVER (ORDER BY creation_date))::BIGINT AS cumulative_issues
FROM dq_review_history
GROUP BY creation_date
