-- uses: dr_annotations, stream_hourly_load
SELECT customer_id, timestamp_hour, dr_record_count, dr_performance_kwh_hourly, load_kwh_hourly,
       coalesce(observed_quarters, 0) AS observed_quarters
FROM dr_annotations LEFT JOIN stream_hourly_load USING (customer_id, timestamp_hour)
