-- uses: held_out_levels
SELECT count(*) FILTER (is_right) AS right_hours, count(*) FILTER (NOT is_right) AS wrong_hours,
       avg(confidence) FILTER (is_right) AS mean_confidence_right,
       avg(confidence) FILTER (NOT is_right) AS mean_confidence_wrong,
       mean_confidence_right - mean_confidence_wrong AS separation
FROM held_out_levels
