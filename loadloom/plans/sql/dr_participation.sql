-- uses: clean_hourly
SELECT 'all' AS segment, count(*) FILTER (is_dr_event) AS dr_hours,
       count(DISTINCT customer_id) FILTER (is_dr_event) AS dr_stations,
       avg(is_dr_event::INTEGER) AS dr_share, NULL::INTEGER AS participation_rank
FROM clean_hourly
UNION ALL
SELECT business_type, count(*) FILTER (is_dr_event),
       count(DISTINCT customer_id) FILTER (is_dr_event) AS dr_stations, avg(is_dr_event::INTEGER),
       row_number() OVER (ORDER BY dr_stations DESC, business_type)::INTEGER
FROM clean_hourly WHERE business_type IS NOT NULL
GROUP BY business_type HAVING bool_or(is_dr_event)
