-- uses: station_stats
SELECT dimension, segment, count(*) AS stations,
       avg(x) AS mean_kwh, stddev_samp(x) AS std_kwh, min(x) AS min_kwh,
       quantile_cont(x, 0.25) AS q25_kwh, quantile_cont(x, 0.5) AS median_kwh,
       quantile_cont(x, 0.75) AS q75_kwh, max(x) AS max_kwh,
       min(x) FILTER (fenced) AS whisker_low, max(x) FILTER (fenced) AS whisker_high,
       count(*) FILTER (NOT fenced) AS beyond_whiskers
FROM (SELECT *, quantile_cont(x, [0.25, 0.75]) OVER (PARTITION BY dimension, segment) AS q,
             x BETWEEN q[1] - 1.5 * (q[2] - q[1]) AND q[2] + 1.5 * (q[2] - q[1]) AS fenced
      FROM (SELECT mean_kwh AS x, unnest(['all', 'business_type', 'city']) AS dimension,
                   unnest(['all', business_type, city]) AS segment
            FROM station_stats))
WHERE segment IS NOT NULL GROUP BY ALL
