-- uses: weather_hourly
SELECT d.city, day_start::DATE AS weather_date, count(timestamp_hour) AS hours,
       avg(temperature_c) AS mean_temperature_c, avg(humidity_pct) AS mean_humidity_pct,
       avg(wind_speed_kmh) AS mean_wind_speed_kmh, avg(cloud_cover_pct) AS mean_cloud_cover_pct
FROM (SELECT city, unnest(generate_series(min(timestamp_hour)::DATE, max(timestamp_hour)::DATE,
                                          INTERVAL 1 DAY)) AS day_start
      FROM weather_hourly GROUP BY city) d
LEFT JOIN weather_hourly w ON w.city = d.city AND timestamp_hour::DATE = day_start::DATE
GROUP BY ALL
