-- uses: daily_verdicts
SELECT today AS report_date, count(*) AS total_records,
       count(*) FILTER (total_issues > 0) AS records_with_issues,
       (20000 * count(*) FILTER (total_issues = 0) // count(*) + 1) // 2 / 100 AS overall_quality_score,
       count(nullif(COLUMNS('^has_(.*_issues)$'), 'N')) AS '\1'
FROM daily_verdicts
GROUP BY today
