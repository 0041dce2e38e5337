-- uses: station_build_summary
SELECT customer_id, missing_ratio,
       CASE WHEN active_days IS NOT NULL
            THEN least(missing_rows / (96 * active_days), 1) END AS in_period_missing_ratio,
       start_timestamp, end_timestamp, active_days,
       coalesce(in_period_missing_ratio < 0.70, false) AS usable,
       coalesce(active_days < 180, false) AS short_history
FROM (SELECT *, (date_diff('minute', start_timestamp, end_timestamp) // 1440 + 1)::INTEGER
                AS active_days
      FROM station_build_summary)
