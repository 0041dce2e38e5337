-- uses: capped_load
SELECT customer_id, timestamp_hour, target,
       max(target) OVER (w RANGE BETWEEN 1 PRECEDING AND 1 PRECEDING) AS load_lag_1h,
       max(target) OVER (w RANGE BETWEEN 2 PRECEDING AND 2 PRECEDING) AS load_lag_2h,
       max(target) OVER (w RANGE BETWEEN 3 PRECEDING AND 3 PRECEDING) AS load_lag_3h,
       max(target) OVER (w RANGE BETWEEN 24 PRECEDING AND 24 PRECEDING) AS load_lag_24h,
       avg(target) OVER w6 AS load_roll_mean_6h,
       stddev_samp(target) OVER w6 AS load_roll_std_6h,
       avg(target) OVER w12 AS load_roll_mean_12h,
       stddev_samp(target) OVER w12 AS load_roll_std_12h,
       avg(target) OVER w24 AS load_roll_mean_24h,
       stddev_samp(target) OVER w24 AS load_roll_std_24h,
       avg(target) OVER w168 AS load_roll_mean_7d,
       stddev_samp(target) OVER w168 AS load_roll_std_7d,
       max(target) OVER (w RANGE BETWEEN 168 PRECEDING AND 168 PRECEDING) AS load_lag_168h
FROM (SELECT *, epoch(timestamp_hour)::BIGINT // 3600 AS hour_no FROM capped_load)
WINDOW w AS (PARTITION BY customer_id ORDER BY hour_no),
       w6 AS (PARTITION BY customer_id ORDER BY hour_no
           RANGE BETWEEN 6 PRECEDING AND 1 PRECEDING),
       w12 AS (PARTITION BY customer_id ORDER BY hour_no
           RANGE BETWEEN 12 PRECEDING AND 1 PRECEDING),
       w24 AS (PARTITION BY customer_id ORDER BY hour_no
           RANGE BETWEEN 24 PRECEDING AND 1 PRECEDING),
       w168 AS (PARTITION BY customer_id ORDER BY hour_no
           RANGE BETWEEN 168 PRECEDING AND 1 PRECEDING)
