-- uses: cell_numbers
WITH counts AS (
    SELECT cell, try_cast(number AS SMALLINT) AS n FROM cell_numbers WHERE number = floor(number)
)
SELECT customer_id, public_private, business_type, contract_type, detailed_type,
       (SELECT number FROM cell_numbers WHERE cell = p.contract_power_kw) AS contract_power_kw,
       (SELECT n FROM counts WHERE cell = p.total_quantity) AS total_quantity,
       (SELECT n FROM counts WHERE cell = p.charger_7kw) AS charger_7kw,
       (SELECT n FROM counts WHERE cell = p.charger_8kw) AS charger_8kw,
       (SELECT n FROM counts WHERE cell = p.other_slow_charger) AS other_slow_charger,
       (SELECT n FROM counts WHERE cell = p.charger_50kw) AS charger_50kw,
       (SELECT n FROM counts WHERE cell = p.other_fast_charger) AS other_fast_charger,
       participate_program, province, city, address
FROM participants p LEFT JOIN station_locations USING (customer_id)
