SELECT organization_id, count(*) AS value_count, min(days) AS min_days, quantile_disc(days, 0.25) AS p25_days,
       quantile_disc(days, 0.5) AS p50_days, quantile_disc(days, 0.75) AS p75_days, max(days) AS max_days
FROM (SELECT *, (effective_end_date - effective_start_date)::INTEGER AS days FROM per_all_assignments_f)
WHERE days >= 0 AND effective_end_date < DATE '4712-12-31'
GROUP BY ALL
