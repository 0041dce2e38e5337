-- uses: station_stats, error_by_station
WITH members AS (
    SELECT 'mean_kwh' AS kind, 60 AS bins, mean_kwh AS x FROM station_stats
    UNION ALL SELECT 'mae', 40, mae FROM error_by_station
), extents AS (
    SELECT kind, bins, min(x) - if(min(x) = max(x), 0.5, 0) AS low,
           max(x) + if(min(x) = max(x), 0.5, 0) AS high
    FROM members GROUP BY ALL
), binned AS (
    SELECT kind, least(floor(bins * (x - low + 1e-12) / (high - low)), bins - 1)::INTEGER AS bin_no, x
    FROM members JOIN extents USING (kind, bins)
)
SELECT kind AS histogram, bin_no, low + bin_no * (high - low) / bins AS bin_low,
       low + (bin_no + 1) * (high - low) / bins AS bin_high, count(x) AS stations
FROM (SELECT *, unnest(range(bins))::INTEGER AS bin_no FROM extents)
LEFT JOIN binned USING (kind, bin_no)
GROUP BY kind, bin_no, bins, low, high
