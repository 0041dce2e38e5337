-- uses: weather_hourly
SELECT timestamp_hour,
       h.temperature_c AS harun_temperature_c,
       h.humidity_pct AS harun_humidity_pct,
       h.precipitation_mm AS harun_precipitation_mm,
       h.wind_speed_kmh AS harun_wind_speed_kmh,
       h.cloud_cover_pct AS harun_cloud_cover_pct,
       h.is_raining::DOUBLE AS harun_is_raining,
       m.temperature_c AS morae_temperature_c,
       m.humidity_pct AS morae_humidity_pct,
       m.precipitation_mm AS morae_precipitation_mm,
       m.wind_speed_kmh AS morae_wind_speed_kmh,
       m.cloud_cover_pct AS morae_cloud_cover_pct,
       m.is_raining::DOUBLE AS morae_is_raining
FROM (SELECT * FROM weather_hourly WHERE city = 'Harun-Si') h
FULL JOIN (SELECT * FROM weather_hourly WHERE city = 'Morae-Si') m USING (timestamp_hour)
