-- uses: dq_summary, kpi_dimension_scores, kpi_issues_by_person_type, kpi_priority_records, kpi_issue_heatmap
-- uses: kpi_business_impact, kpi_issue_cooccurrence, kpi_quality_trend, kpi_resolution_rate
-- uses: kpi_department_quality, kpi_department_trend, department_quality_rollup
SELECT report_name, row_count, coalesce(total, 0)::BIGINT AS control_total
FROM (
    SELECT 'dq_summary' AS report_name, count(*) AS row_count, sum(records_with_issues) AS total FROM dq_summary
    UNION ALL SELECT 'kpi_dimension_scores', count(*), sum(total_records) FROM kpi_dimension_scores
    UNION ALL SELECT 'kpi_issues_by_person_type', count(*), sum(total_issues) FROM kpi_issues_by_person_type
    UNION ALL SELECT 'kpi_priority_records', count(*), sum(total_issues) FROM kpi_priority_records
    UNION ALL SELECT 'kpi_issue_heatmap', count(*), sum(issue_count) FROM kpi_issue_heatmap
    UNION ALL SELECT 'kpi_business_impact', count(*), sum(issue_count) FROM kpi_business_impact
    UNION ALL SELECT 'kpi_issue_cooccurrence', count(*), sum(record_count) FROM kpi_issue_cooccurrence
    UNION ALL SELECT 'kpi_quality_trend', count(*), sum(records_with_issues) FROM kpi_quality_trend
    UNION ALL SELECT 'kpi_resolution_rate', count(*), sum(resolved_issues) FROM kpi_resolution_rate
    UNION ALL SELECT 'kpi_department_quality', count(*), sum(total_records) FROM kpi_department_quality
    UNION ALL SELECT 'kpi_department_trend', count(*), sum(total_records) FROM kpi_department_trend
    UNION ALL SELECT 'department_quality_rollup', count(*), sum(records_with_issues) FROM department_quality_rollup
)
