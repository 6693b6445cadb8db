-- uses: dq_summary
SELECT quality_score, quality_band, total_records - records_with_issues AS valid_records, records_with_issues
FROM dq_summary
