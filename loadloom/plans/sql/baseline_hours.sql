-- uses: clean_hourly
SELECT customer_id, timestamp_hour, load_kwh_clean, business_type, city, hour, day_of_week,
       is_weekend, month, season, year, is_holiday
FROM clean_hourly
WHERE load_kwh_clean IS NOT NULL AND NOT (is_dr_event OR imputed_ffill OR load_flag_outlier)
