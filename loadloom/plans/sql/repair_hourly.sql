-- uses: build_hourly, admitted_stations
SELECT customer_id, timestamp_hour,
       CASE WHEN filled < 0 THEN 0 ELSE filled END AS load_kwh_clean,
       load_kwh_hourly,
       CASE WHEN observed_quarters BETWEEN 1 AND 3 THEN load_kwh_hourly * 4 / observed_quarters
            ELSE load_kwh_hourly END AS load_kwh_hourly_scaled,
       observed_quarters, observed_quarters BETWEEN 1 AND 3 AS partial_hour,
       load_kwh_hourly IS NULL AND filled IS NOT NULL AS imputed_ffill,
       coalesce(filled < 0, false) AS load_flag_negative_corrected, is_dr_event
FROM (SELECT *, last_value(load_kwh_hourly IGNORE NULLS) OVER (
                    PARTITION BY customer_id ORDER BY timestamp_hour ROWS 3 PRECEDING) AS filled
      FROM build_hourly JOIN admitted_stations USING (customer_id))
WHERE timestamp_hour >= start_timestamp
