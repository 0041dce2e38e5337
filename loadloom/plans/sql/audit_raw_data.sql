-- uses: build_hourly, station_measures
WITH loads AS (
    SELECT load_kwh_hourly AS x FROM build_hourly WHERE x IS NOT NULL AND NOT is_dr_event
), members AS (
    SELECT 'load_all' AS kind, 200 AS bins, x FROM loads
    UNION ALL SELECT 'load_up_to_20', 100, x FROM loads WHERE x <= 20
    UNION ALL SELECT measure, 50, x FROM station_measures
              WHERE measure LIKE '%ratio' AND x IS NOT NULL
), extents AS (
    SELECT kind, bins, min(x) - if(min(x) = max(x), 0.5, 0) AS low,
           max(x) + if(min(x) = max(x), 0.5, 0) AS high
    FROM members GROUP BY ALL
), binned AS (
    SELECT kind, least(floor(bins * (x - low + 1e-12) / (high - low)), bins - 1)::INTEGER AS bin_no, x
    FROM members JOIN extents USING (kind, bins)
)
SELECT kind AS histogram, bin_no, low + bin_no * (high - low) / bins AS bin_low,
       low + (bin_no + 1) * (high - low) / bins AS bin_high, count(x) AS frequency
FROM (SELECT *, unnest(range(bins))::INTEGER AS bin_no FROM extents)
LEFT JOIN binned USING (kind, bin_no)
GROUP BY kind, bin_no, bins, low, high
