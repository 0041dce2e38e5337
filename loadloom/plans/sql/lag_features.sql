-- uses: capped_load
SELECT customer_id, timestamp_hour, target,
       lag(target, 1) OVER w AS load_lag_1h,
       lag(target, 2) OVER w AS load_lag_2h,
       lag(target, 3) OVER w AS load_lag_3h,
       lag(target, 24) OVER w AS load_lag_24h,
       avg(target) OVER w6 AS load_roll_mean_6h,
       stddev_samp(target) OVER w6 AS load_roll_std_6h,
       avg(target) OVER w12 AS load_roll_mean_12h,
       stddev_samp(target) OVER w12 AS load_roll_std_12h,
       avg(target) OVER w24 AS load_roll_mean_24h,
       stddev_samp(target) OVER w24 AS load_roll_std_24h,
       avg(target) OVER w168 AS load_roll_mean_7d,
       stddev_samp(target) OVER w168 AS load_roll_std_7d,
       lag(target, 168) OVER w AS load_lag_168h,
       load_lag_1h - load_lag_2h AS load_change_1h,
       least(coalesce(load_lag_1h / nullif(load_roll_mean_24h, 0), 1), 10) AS load_ratio_24h
FROM capped_load
WINDOW w AS (PARTITION BY customer_id ORDER BY timestamp_hour),
       w6 AS (PARTITION BY customer_id ORDER BY timestamp_hour
           ROWS BETWEEN 6 PRECEDING AND 1 PRECEDING),
       w12 AS (PARTITION BY customer_id ORDER BY timestamp_hour
           ROWS BETWEEN 12 PRECEDING AND 1 PRECEDING),
       w24 AS (PARTITION BY customer_id ORDER BY timestamp_hour
           ROWS BETWEEN 24 PRECEDING AND 1 PRECEDING),
       w168 AS (PARTITION BY customer_id ORDER BY timestamp_hour
           ROWS BETWEEN 168 PRECEDING AND 1 PRECEDING)
