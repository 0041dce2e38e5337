-- uses: clean_hourly, event_hours, hourly_profile, day_type_contrast, station_stats, station_map
SELECT count(DISTINCT customer_id) AS stations, count(*) AS cleaned_rows,
       min(timestamp_hour) AS first_hour, max(timestamp_hour) AS last_hour,
       (SELECT count(*) FROM event_hours) AS dr_hours,
       (SELECT count(*) FROM baseline_hours) AS baseline_rows,
       (SELECT count(DISTINCT customer_id) FROM baseline_hours) AS baseline_stations,
       (SELECT avg(load_kwh_clean) FROM baseline_hours) AS mean_kwh,
       (SELECT hour FROM hourly_profile WHERE is_peak) AS peak_hour,
       (SELECT hour FROM hourly_profile WHERE is_trough) AS trough_hour,
       (SELECT ratio FROM day_type_contrast WHERE day_type = 'weekend') AS weekend_ratio,
       (SELECT ratio FROM day_type_contrast WHERE day_type = 'holiday') AS holiday_ratio,
       (SELECT count(*) FROM station_stats WHERE low_use) AS low_use_stations,
       (SELECT avg(low_use::INTEGER) FROM station_stats) AS low_use_share,
       (SELECT count(*) FROM station_map) AS located_stations
FROM clean_hourly
