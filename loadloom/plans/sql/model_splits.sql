-- uses: build_features
SELECT customer_id, timestamp_hour,
       CASE WHEN is_test THEN 'test'
            WHEN row_number() OVER (PARTITION BY is_test ORDER BY customer_id, timestamp_hour)
                 <= 9 * count(*) OVER (PARTITION BY is_test) // 10 THEN 'fit'
            ELSE 'validation' END AS split_name,
       target,
       CASE WHEN target < 0.1 THEN 0 WHEN target < 5 THEN 1 WHEN target < 20 THEN 2
            ELSE 3 END AS demand_level
FROM (SELECT *, timestamp_hour >= '2022-07-01' AS is_test FROM build_features)
