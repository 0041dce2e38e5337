-- uses: station_metadata
-- The station register with its categories trimmed and title-cased, letter by letter.
WITH spellings AS (
    SELECT DISTINCT unnest([public_private, business_type, contract_type, detailed_type,
                            province, city]) AS typed
    FROM station_metadata
), titles AS (
    SELECT typed, regexp_replace(typed, '^[\pZ\t-\r\x85]+|[\pZ\t-\r\x85]+$', '', 'g') AS bare,
           coalesce(array_to_string(
               [CASE WHEN i > 1 AND regexp_matches(bare[i - 1], '[\p{Lu}\p{Ll}\p{Lt}]')
                     THEN lower(bare[i]) ELSE upper(bare[i]) END
                FOR i IN range(1, length(bare) + 1)], ''), '') AS title
    FROM spellings
)
SELECT * REPLACE (
    (SELECT title FROM titles WHERE typed = s.public_private) AS public_private,
    (SELECT title FROM titles WHERE typed = s.business_type) AS business_type,
    (SELECT title FROM titles WHERE typed = s.contract_type) AS contract_type,
    (SELECT title FROM titles WHERE typed = s.detailed_type) AS detailed_type,
    (SELECT title FROM titles WHERE typed = s.province) AS province,
    (SELECT title FROM titles WHERE typed = s.city) AS city)
FROM station_metadata s
