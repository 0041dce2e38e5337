-- uses: station_build_summary, station_quality
SELECT unnest(['rows_total', 'non_null_rows', 'missing_rows', 'missing_ratio',
               'dr_event_quarter_rows', 'dr_event_hour_count',
               'in_period_missing_ratio']) AS measure,
       unnest([rows_total, non_null_rows, missing_rows, s.missing_ratio, dr_event_quarter_rows,
               dr_event_hour_count, in_period_missing_ratio]) AS x
FROM station_build_summary s JOIN station_quality USING (customer_id)
