-- uses: quarter_hour_readings
SELECT customer_id, date_trunc('hour', reading_ts) AS timestamp_hour,
       sum(load_kwh) AS load_kwh_hourly,
       count(load_kwh)::INTEGER AS observed_quarters,
       greatest(4 - count(load_kwh), 0)::INTEGER AS missing_quarters
FROM quarter_hour_readings WHERE reading_ts IS NOT NULL GROUP BY ALL
