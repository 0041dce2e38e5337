-- uses: station_build_summary, station_quality
SELECT customer_id, rows_total, missing_rows, q.start_timestamp, q.end_timestamp, active_days,
       in_period_missing_ratio, usable
FROM station_quality q JOIN station_build_summary USING (customer_id)
