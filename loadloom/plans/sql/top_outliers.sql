-- uses: clean_hourly
SELECT row_number() OVER (ORDER BY load_kwh_clean DESC, customer_id, timestamp_hour)::INTEGER
           AS outlier_rank,
       customer_id, timestamp_hour, load_kwh_clean, observed_quarters, business_type,
       contract_power_kw, load_flag_outlier_zscore, load_flag_outlier_iqr
FROM clean_hourly WHERE load_flag_outlier QUALIFY outlier_rank <= 20
