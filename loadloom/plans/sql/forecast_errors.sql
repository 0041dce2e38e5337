-- uses: naive_forecasts
-- The scores of both naive forecasts on both splits.
SELECT model, split_name, count(target) AS hours, avg(abs(miss)) AS mae,
       sqrt(avg(miss * miss)) AS rmse,
       100 * avg(abs(miss) / target) FILTER (target > 0) AS mape_pct,
       1 - avg(miss * miss) / nullif(var_pop(target), 0) AS r2
FROM (VALUES ('persistence', 'train'), ('persistence', 'test'), ('station_hour_mean', 'train'),
             ('station_hour_mean', 'test')) cells(model, split_name)
LEFT JOIN (SELECT split_name, target, unnest(['persistence', 'station_hour_mean']) AS model,
                  target - unnest([persistence, station_hour_mean]) AS miss
           FROM naive_forecasts) USING (model, split_name)
GROUP BY ALL
