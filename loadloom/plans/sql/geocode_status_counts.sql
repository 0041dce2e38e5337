-- uses: geocode_stations
SELECT geocode_status, count(customer_id) AS stations
FROM (VALUES ('ok'), ('fallback_city'), ('failed')) statuses(geocode_status)
LEFT JOIN geocode_stations USING (geocode_status) GROUP BY ALL
