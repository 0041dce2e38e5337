-- uses: event_hours, baseline_hours
SELECT customer_id, count(*) AS dr_hours, sum(load_kwh_clean) AS actual_kwh,
       sum(typical) AS typical_kwh, sum(dr_performance_kwh_hourly) AS credited_kwh,
       actual_kwh / nullif(typical_kwh, 0) AS load_ratio
FROM event_hours
JOIN (SELECT customer_id, hour, avg(load_kwh_clean) AS typical FROM baseline_hours GROUP BY ALL)
     USING (customer_id, hour)
GROUP BY customer_id
