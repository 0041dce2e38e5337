-- uses: baseline_hours
WITH members AS (SELECT unnest(['all', business_type]) AS segment, * FROM baseline_hours)
SELECT segment, day_of_week, hour, count(customer_id) AS hours,
       coalesce(avg(load_kwh_clean), 0) AS mean_kwh
FROM (SELECT segment, (i // 24)::INTEGER AS day_of_week, (i % 24)::INTEGER AS hour
      FROM (SELECT segment, unnest(range(168)) AS i
            FROM (SELECT segment FROM members WHERE segment IS NOT NULL UNION SELECT 'all')))
LEFT JOIN members USING (segment, day_of_week, hour)
GROUP BY ALL
