-- uses: cell_numbers
SELECT customer_id,
       try_strptime(try_cast(d.number AS BIGINT)::VARCHAR, '%Y%m%d')
           + to_hours(try_cast(trunc(t.number) AS SMALLINT)) AS timestamp_hour,
       coalesce(sum(p.number), 0) AS dr_performance_kwh_hourly,
       count(*) AS dr_record_count
FROM dr_records
JOIN cell_numbers d ON d.cell = event_date
JOIN cell_numbers t ON t.cell = event_time
LEFT JOIN cell_numbers p ON p.cell = performance_kwh
WHERE customer_id IS NOT NULL AND timestamp_hour IS NOT NULL
  AND d.number = floor(d.number) AND d.number BETWEEN 10000000 AND 99999999
GROUP BY ALL
