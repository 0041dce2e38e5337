-- Every distinct cell text of the raw inputs that is a finite decimal, with its value.
SELECT cell, try_cast(trim(cell, ' ') AS DOUBLE) AS number
FROM (
    SELECT unnest(string_split(line_text, ',')) AS cell FROM load_days
    UNION SELECT unnest([event_date, event_time, performance_kwh]) FROM dr_records
    UNION SELECT unnest([contract_power_kw, total_quantity, charger_7kw, charger_8kw,
                         other_slow_charger, charger_50kw, other_fast_charger]) FROM participants
)
WHERE regexp_full_match(cell, ' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *')
  AND isfinite(number)
