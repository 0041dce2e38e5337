-- uses: stream_hourly_load, dr_annotations, station_metadata
SELECT h.*, dr_record_count IS NOT NULL AS is_dr_event, dr_performance_kwh_hourly,
       s.* EXCLUDE (customer_id)
FROM stream_hourly_load h
JOIN station_metadata s USING (customer_id)
LEFT JOIN dr_annotations USING (customer_id, timestamp_hour)
