-- uses: station_stats
SELECT attribute, count(x) AS stations, nullif(corr(x, mean_kwh), 'NaN') AS pearson_r
FROM (VALUES ('contract_power_kw'), ('total_quantity')) attributes(attribute)
LEFT JOIN (SELECT mean_kwh, unnest(['contract_power_kw', 'total_quantity']) AS attribute,
                  unnest([contract_power_kw, total_quantity]) AS x
           FROM station_stats) USING (attribute)
GROUP BY ALL
