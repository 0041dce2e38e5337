-- uses: held_out_levels
SELECT dimension, slot, count(*) AS hours, avg(is_right::INTEGER) AS accuracy,
       avg(is_right::INTEGER) FILTER (demand_level = 0) AS recall_idle,
       avg(is_right::INTEGER) FILTER (demand_level = 1) AS recall_low,
       avg(is_right::INTEGER) FILTER (demand_level = 2) AS recall_medium,
       avg(is_right::INTEGER) FILTER (demand_level = 3) AS recall_high
FROM (SELECT *, unnest(['hour', 'day_of_week']) AS dimension,
             unnest([hour(timestamp_hour), isodow(timestamp_hour) - 1])::INTEGER AS slot
      FROM held_out_levels)
GROUP BY ALL
