-- uses: weather_daily
SELECT weather_date, h.mean_temperature_c AS harun_c, m.mean_temperature_c AS morae_c,
       harun_c - morae_c AS difference_c, avg(difference_c) OVER () AS mean_difference_c
FROM weather_daily h JOIN weather_daily m USING (weather_date)
WHERE h.city = 'Harun-Si' AND m.city = 'Morae-Si' AND difference_c IS NOT NULL
