-- uses: held_out_levels
SELECT *, (sum(hours) OVER actual)::BIGINT AS level_hours,
       (sum(hours) FILTER (demand_level <> predicted_level) OVER actual)::BIGINT AS level_wrong,
       hours / nullif(level_hours, 0) AS level_share
FROM (SELECT demand_level, predicted_level, count(customer_id) AS hours
      FROM (SELECT (i // 4)::INTEGER AS demand_level, (i % 4)::INTEGER AS predicted_level
            FROM range(16) cells(i))
      LEFT JOIN held_out_levels USING (demand_level, predicted_level) GROUP BY ALL)
WINDOW actual AS (PARTITION BY demand_level)
