-- uses: dq_review
SELECT (COLUMNS('^has_(name|email|dob|nino)_issues$') = 'Y')::INTEGER AS '\1_issue', count(*) AS record_count
FROM dq_review
GROUP BY ALL
