-- uses: model_splits
WITH shares AS (
    SELECT customer_id, hour(timestamp_hour) AS hour_of_day,
           [avg((demand_level = 0)::DOUBLE), avg((demand_level = 1)::DOUBLE),
            avg((demand_level = 2)::DOUBLE), avg((demand_level = 3)::DOUBLE)] AS p
    FROM model_splits WHERE split_name <> 'test'
    GROUP BY GROUPING SETS ((customer_id, hour_of_day), ())
), matched AS (
    SELECT m.*, s.p AS own, (SELECT p FROM shares WHERE customer_id IS NULL) AS overall
    FROM model_splits m
    LEFT JOIN shares s ON s.customer_id = m.customer_id AND hour_of_day = hour(timestamp_hour)
)
SELECT customer_id, timestamp_hour, if(split_name = 'test', 'test', 'train') AS split_name,
       demand_level, list_position(overall, list_max(overall)) - 1 AS majority_level,
       list_position(p, list_max(p)) - 1 AS predicted_level,
       p[1] AS p_idle, p[2] AS p_low, p[3] AS p_medium, p[4] AS p_high, list_max(p) AS confidence
FROM (SELECT *, coalesce(own, overall) AS p FROM matched) WHERE overall[1] IS NOT NULL
