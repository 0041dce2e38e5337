-- uses: quarter_hour_readings
SELECT * FROM (
    SELECT customer_id, meter_no, reading_ts::DATE AS load_date, file_id, line_no, received_at,
           count(load_kwh)::INTEGER AS observed_quarters, sum(load_kwh) AS load_kwh
    FROM quarter_hour_readings JOIN load_files USING (file_id)
    WHERE reading_ts IS NOT NULL GROUP BY ALL
)
QUALIFY row_number() OVER (PARTITION BY customer_id, meter_no, load_date
                           ORDER BY received_at DESC, file_id DESC, line_no DESC) = 1
