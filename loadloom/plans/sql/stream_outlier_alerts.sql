-- uses: quarter_hour_readings, outlier_stats
SELECT h.*, CASE WHEN load_kwh < 0 THEN 'negative'
                 WHEN abs(load_kwh - station_mean) > 4 * station_std THEN 'zscore' END AS reason
FROM (SELECT customer_id, file_id, line_no, date_trunc('hour', reading_ts) AS timestamp_hour,
             sum(load_kwh) AS load_kwh
      FROM quarter_hour_readings WHERE reading_ts IS NOT NULL GROUP BY ALL) h
LEFT JOIN outlier_stats USING (customer_id)
WHERE reason IS NOT NULL
