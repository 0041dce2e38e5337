-- uses: repair_hourly, build_hourly, outlier_stats, standard_stations
SELECT customer_id, timestamp_hour, load_kwh_clean, r.load_kwh_hourly, load_kwh_hourly_scaled,
       r.observed_quarters, missing_quarters, partial_hour, partial_hour AS partial_hour_scaled,
       imputed_ffill, load_flag_negative_corrected, far OR high AS load_flag_outlier,
       far AS load_flag_outlier_zscore, high AS load_flag_outlier_iqr, r.is_dr_event,
       dr_performance_kwh_hourly, r.is_dr_event AS exclude_from_baseline,
       s.* EXCLUDE (customer_id),
       hour(timestamp_hour)::INTEGER AS hour, (isodow(timestamp_hour) - 1)::INTEGER AS day_of_week,
       isodow(timestamp_hour) >= 6 AS is_weekend, month(timestamp_hour)::INTEGER AS month,
       ['winter', 'spring', 'summer', 'fall'][month(timestamp_hour) % 12 // 3 + 1] AS season,
       year(timestamp_hour)::INTEGER AS year,
       timestamp_hour::DATE IN (SELECT holiday_date FROM holidays) AS is_holiday
FROM (SELECT *, coalesce(abs(load_kwh_clean - station_mean) > 4 * station_std, false) AS far,
             coalesce(load_kwh_clean > station_q75 + 1.5 * station_iqr, false) AS high
      FROM repair_hourly LEFT JOIN outlier_stats USING (customer_id)) r
JOIN build_hourly USING (customer_id, timestamp_hour)
JOIN standard_stations s USING (customer_id)
