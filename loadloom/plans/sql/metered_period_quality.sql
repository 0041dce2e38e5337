-- uses: quarter_hour_readings
WITH periods AS (
    SELECT customer_id, date_trunc('hour', min(reading_ts)) AS opened,
           date_trunc('hour', max(reading_ts)) AS closed
    FROM quarter_hour_readings WHERE load_kwh IS NOT NULL GROUP BY ALL
), totals AS (
    SELECT customer_id, count(*) - count(load_kwh) AS missing_rows,
           missing_rows / count(*) AS missing_ratio,
           min(reading_ts) FILTER (opened IS NOT NULL) AS start_timestamp,
           max(reading_ts) FILTER (opened IS NOT NULL) AS end_timestamp
    FROM quarter_hour_readings
    SEMI JOIN participants USING (customer_id)
    LEFT JOIN periods USING (customer_id)
    WHERE reading_ts IS NULL OR opened IS NULL
       OR date_trunc('hour', reading_ts) BETWEEN opened AND closed
    GROUP BY customer_id
)
SELECT customer_id, missing_ratio,
       CASE WHEN active_days IS NOT NULL
            THEN least(missing_rows / (96 * active_days), 1) END AS in_period_missing_ratio,
       start_timestamp, end_timestamp, active_days,
       coalesce(in_period_missing_ratio < 0.70, false) AS usable,
       coalesce(active_days < 180, false) AS short_history
FROM (SELECT *, (date_diff('minute', start_timestamp, end_timestamp) // 1440 + 1)::INTEGER
                AS active_days
      FROM totals)
