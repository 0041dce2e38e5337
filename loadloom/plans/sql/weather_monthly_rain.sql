-- uses: weather_hourly, weather_daily
SELECT d.city, last_day(weather_date) AS month_end, count(w.precipitation_mm) AS measured_hours,
       coalesce(sum(w.precipitation_mm), 0) AS precipitation_mm
FROM weather_daily d
LEFT JOIN weather_hourly w ON w.city = d.city AND timestamp_hour::DATE = weather_date
GROUP BY ALL
