-- uses: pay_figures
SELECT column_name, count(figure) AS value_count, avg(figure) AS mean_value, stddev_samp(figure) AS stddev_value,
       min(figure) AS min_value, quantile_cont(figure, 0.25) AS p25, quantile_cont(figure, 0.5) AS p50,
       quantile_cont(figure, 0.75) AS p75, max(figure) AS max_value
FROM unnest(['commission_pct', 'salary', 'service_days']) AS names (column_name)
LEFT JOIN pay_figures USING (column_name)
GROUP BY ALL
