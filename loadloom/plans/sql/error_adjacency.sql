-- uses: held_out_levels
SELECT count(*) AS hours, count(*) FILTER (NOT is_right) AS errors,
       count(*) FILTER (abs(demand_level - predicted_level) = 1) AS adjacent_errors,
       errors - adjacent_errors AS distant_errors,
       adjacent_errors / nullif(errors, 0) AS adjacent_share,
       distant_errors / nullif(errors, 0) AS distant_share
FROM held_out_levels
