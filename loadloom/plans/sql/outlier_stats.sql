-- uses: repair_hourly
SELECT customer_id, count(*) AS hours, avg(load_kwh_clean) AS station_mean,
       stddev_samp(load_kwh_clean) AS station_std,
       quantile_cont(load_kwh_clean, 0.25) AS station_q25,
       quantile_cont(load_kwh_clean, 0.75) AS station_q75,
       station_q75 - station_q25 AS station_iqr
FROM repair_hourly
WHERE load_kwh_clean IS NOT NULL AND NOT is_dr_event AND NOT imputed_ffill
GROUP BY customer_id
