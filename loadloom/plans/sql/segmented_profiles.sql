-- uses: baseline_hours
SELECT dimension, segment, hour, count(*) AS hours, avg(load_kwh_clean) AS mean_kwh
FROM (SELECT unnest(['day_type', 'season', 'year']) AS dimension,
             unnest([if(is_weekend, 'weekend', 'weekday'), season, year::VARCHAR]) AS segment,
             hour, load_kwh_clean
      FROM baseline_hours)
GROUP BY ALL
