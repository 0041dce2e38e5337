-- uses: held_out_levels
WITH members AS (
    SELECT if(is_right, 'right', 'wrong') AS kind, 50 AS bins, confidence AS x FROM held_out_levels
), extents AS (
    SELECT kind, bins, count(*) AS total, min(x) - if(min(x) = max(x), 0.5, 0) AS low,
           max(x) + if(min(x) = max(x), 0.5, 0) AS high
    FROM members GROUP BY ALL
), binned AS (
    SELECT kind, least(floor(bins * (x - low) / (high - low)), bins - 1)::INTEGER AS bin_no, x
    FROM members JOIN extents USING (kind, bins)
)
SELECT kind AS outcome, bin_no, low + bin_no * (high - low) / bins AS bin_low,
       low + (bin_no + 1) * (high - low) / bins AS bin_high, count(x) AS hours,
       count(x) / total / ((high - low) / bins) AS density
FROM (SELECT *, unnest(range(bins))::INTEGER AS bin_no FROM extents)
LEFT JOIN binned USING (kind, bin_no)
GROUP BY kind, bin_no, bins, total, low, high
