-- uses: stream_hourly_load
SELECT customer_id, last_hour,
       loads[1] AS load_lag_1h,
       loads[2] AS load_lag_2h,
       loads[3] AS load_lag_3h,
       loads[24] AS load_lag_24h,
       list_avg(loads[:6]) AS load_roll_mean_6h,
       list_stddev_samp(loads[:6]) AS load_roll_std_6h,
       list_avg(loads[:12]) AS load_roll_mean_12h,
       list_stddev_samp(loads[:12]) AS load_roll_std_12h,
       list_avg(loads[:24]) AS load_roll_mean_24h,
       list_stddev_samp(loads[:24]) AS load_roll_std_24h,
       list_avg(loads[:168]) AS load_roll_mean_7d,
       list_stddev_samp(loads[:168]) AS load_roll_std_7d,
       loads[168] AS load_lag_168h
FROM (SELECT customer_id, max(timestamp_hour) AS last_hour,
             list(greatest(load_kwh_hourly, 0) ORDER BY timestamp_hour DESC) AS loads
      FROM stream_hourly_load WHERE load_kwh_hourly IS NOT NULL GROUP BY ALL)
