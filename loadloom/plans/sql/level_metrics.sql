-- uses: naive_demand_levels, held_out_residuals
-- Each metric for the naive levels on 'train' and 'test', and for the classed forecast.
WITH answers AS (
    SELECT split_name AS run, demand_level AS actual, predicted_level AS guess
    FROM naive_demand_levels
    UNION ALL
    SELECT 'regression', demand_level,
           len(list_filter([0.1, 5, 20], lambda edge: predicted >= edge - 1e-12))
    FROM held_out_residuals JOIN naive_demand_levels USING (customer_id, timestamp_hour)
), levels AS (
    SELECT run, k, count(*) FILTER (actual = k) AS support,
           count(*) FILTER (actual = k AND guess = k) AS hits,
           2 * hits / nullif(support + count(*) FILTER (guess = k), 0) AS f1
    FROM (SELECT *, unnest([0, 1, 2, 3]) AS k FROM answers) GROUP BY run, k
), scores AS (
    SELECT run, [sum(hits) / sum(support), avg(f1), sum(f1 * support) / sum(support)]
                || list(coalesce(f1, 0) ORDER BY k) AS score
    FROM levels GROUP BY run
)
SELECT ['accuracy', 'f1_macro', 'f1_weighted', 'f1_idle', 'f1_low', 'f1_medium', 'f1_high'][i]
           AS metric,
       (SELECT score FROM scores WHERE run = 'train')[i] AS train_value,
       (SELECT score FROM scores WHERE run = 'test')[i] AS test_value,
       (SELECT score FROM scores WHERE run = 'regression')[i] AS regression_value
FROM range(1, 8) places(i)
