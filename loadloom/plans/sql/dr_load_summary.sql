-- uses: event_hours, baseline_hours
SELECT regime, count(x) AS hours, count(DISTINCT customer_id) AS stations,
       avg(x) AS mean_kwh, stddev_samp(x) AS std_kwh, min(x) AS min_kwh,
       quantile_cont(x, 0.25) AS q25_kwh, quantile_cont(x, 0.5) AS median_kwh,
       quantile_cont(x, 0.75) AS q75_kwh, max(x) AS max_kwh
FROM (VALUES ('dr_event'), ('baseline')) regimes(regime)
LEFT JOIN (SELECT 'dr_event' AS regime, customer_id, load_kwh_clean AS x FROM event_hours
           UNION ALL SELECT 'baseline', customer_id, load_kwh_clean FROM baseline_hours)
     USING (regime)
GROUP BY ALL
