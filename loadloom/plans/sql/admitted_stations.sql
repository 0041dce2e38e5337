-- uses: station_quality
-- The stations that cleaning takes: usable and not residential.
SELECT customer_id, start_timestamp
FROM station_quality JOIN participants USING (customer_id)
WHERE usable
  AND NOT regexp_matches(lower(coalesce(contract_type, '')), '^[\pZ\t-\r\x85]*residential')
