-- uses: clean_hourly
SELECT customer_id, timestamp_hour, load_kwh_clean,
       quantile_cont(load_kwh_clean, 0.995) OVER (PARTITION BY customer_id) AS load_cap,
       least(load_kwh_clean, load_cap) AS target
FROM clean_hourly WHERE load_kwh_clean IS NOT NULL AND NOT is_dr_event
