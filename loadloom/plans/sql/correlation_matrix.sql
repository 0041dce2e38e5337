-- uses: baseline_hours, standard_stations
WITH vectors AS (
    SELECT [load_kwh_clean, hour, day_of_week, is_weekend::INTEGER, month, is_holiday::INTEGER,
            contract_power_kw, total_quantity, charger_7kw, charger_8kw, charger_50kw,
            other_slow_charger, other_fast_charger] AS v
    FROM baseline_hours JOIN standard_stations USING (customer_id)
    UNION ALL SELECT NULL
), pairs AS (
    SELECT i, regr_count(v[i // 13 + 1], v[i % 13 + 1])::BIGINT AS pair_rows,
           nullif(corr(v[i // 13 + 1], v[i % 13 + 1]), 'NaN') AS pearson_r,
           ['load_kwh_clean', 'hour', 'day_of_week', 'is_weekend', 'month', 'is_holiday',
            'contract_power_kw', 'total_quantity', 'charger_7kw', 'charger_8kw', 'charger_50kw',
            'other_slow_charger', 'other_fast_charger'] AS labels,
           i BETWEEN 1 AND 12 AND pearson_r IS NOT NULL AS ranked
    FROM (SELECT v, unnest(range(169)) AS i FROM vectors) GROUP BY i
)
SELECT labels[i // 13 + 1] AS column_a, labels[i % 13 + 1] AS column_b, pair_rows, pearson_r,
       CASE WHEN ranked THEN row_number() OVER (
           PARTITION BY ranked ORDER BY round(pearson_r, 9) DESC, column_b)::INTEGER
       END AS load_rank
FROM pairs
