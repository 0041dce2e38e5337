-- uses: baseline_hours
SELECT 'day_of_week' AS dimension,
       ['Mon', 'Tue', 'Wed', 'Thu', 'Fri', 'Sat', 'Sun'][i + 1] AS segment,
       i::INTEGER AS sort_order, count(customer_id) AS hours, avg(load_kwh_clean) AS mean_kwh
FROM range(7) places(i) LEFT JOIN baseline_hours ON day_of_week = i GROUP BY i
UNION ALL
SELECT 'season', season, i, count(customer_id), avg(load_kwh_clean)
FROM (VALUES ('winter', 0), ('spring', 1), ('summer', 2), ('fall', 3)) seasons(season, i)
LEFT JOIN baseline_hours USING (season) GROUP BY season, i
