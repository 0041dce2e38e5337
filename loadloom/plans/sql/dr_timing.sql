-- uses: event_hours
SELECT 'hour' AS dimension, strftime(timestamp_hour, '%H') AS segment, count(*) AS dr_hours
FROM event_hours GROUP BY ALL
UNION ALL
SELECT 'month', strftime(timestamp_hour, '%Y-%m'), count(*) FROM event_hours GROUP BY ALL
