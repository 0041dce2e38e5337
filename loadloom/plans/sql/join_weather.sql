-- uses: clean_hourly, weather_hourly
SELECT c.*, w.* EXCLUDE (timestamp_hour, city)
FROM clean_hourly c
LEFT JOIN weather_hourly w
       ON w.timestamp_hour = c.timestamp_hour
      AND w.city = CASE WHEN c.city = 'Morae-Si' THEN 'Morae-Si' ELSE 'Harun-Si' END
