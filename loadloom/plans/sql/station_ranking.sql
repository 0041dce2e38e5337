-- uses: station_stats
SELECT side,
       row_number() OVER (PARTITION BY side ORDER BY sort_key, customer_id)::INTEGER
           AS station_rank,
       customer_id, mean_kwh, median_kwh, max_kwh, obs_hours, business_type, city, contract_power_kw
FROM (SELECT *, unnest(['top', 'bottom']) AS side, unnest([-mean_kwh, mean_kwh]) AS sort_key
      FROM station_stats)
QUALIFY station_rank <= 10
