-- uses: audit_step_log
SELECT field_name, sum(records_affected)::BIGINT AS total_records_cleaned FROM audit_step_log GROUP BY ALL
