-- uses: event_hours, baseline_hours
SELECT hour, count(during) AS dr_hours, avg(during) AS dr_mean_kwh,
       count(usual) AS normal_hours, avg(usual) AS normal_mean_kwh
FROM (SELECT hour, load_kwh_clean AS during, NULL AS usual FROM event_hours
      UNION ALL
      SELECT hour, NULL, load_kwh_clean
      FROM baseline_hours SEMI JOIN event_hours USING (customer_id))
GROUP BY ALL
