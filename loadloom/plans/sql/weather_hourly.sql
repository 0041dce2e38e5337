SELECT * EXCLUDE (payload_id), coalesce(precipitation_mm > 0, false) AS is_raining
FROM (
    SELECT payload_id,
           timezone('Asia/Seoul', to_timestamp(start_epoch + (i - 1) * step_seconds))
               AS timestamp_hour,
           city,
           CASE WHEN isfinite(temperature_c[i]) THEN temperature_c[i] END AS temperature_c,
           CASE WHEN isfinite(humidity_pct[i]) THEN humidity_pct[i] END AS humidity_pct,
           CASE WHEN isfinite(precipitation_mm[i]) THEN precipitation_mm[i] END AS precipitation_mm,
           CASE WHEN isfinite(wind_speed_kmh[i]) THEN wind_speed_kmh[i] END AS wind_speed_kmh,
           CASE WHEN isfinite(cloud_cover_pct[i]) THEN cloud_cover_pct[i] END AS cloud_cover_pct
    FROM (SELECT *, unnest(range(1, (end_epoch - start_epoch - 1) // step_seconds + 2)) AS i
          FROM weather_payloads WHERE step_seconds > 0 AND end_epoch > start_epoch)
)
QUALIFY row_number() OVER (PARTITION BY city, timestamp_hour ORDER BY payload_id DESC) = 1
