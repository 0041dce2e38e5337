-- uses: build_hourly, clean_hourly
SELECT *, hours / sum(hours) OVER (PARTITION BY column_name) AS share,
       row_number() OVER (PARTITION BY column_name ORDER BY hours DESC, value_text)::INTEGER
           AS frequency_rank,
       frequency_rank <= 15 AS is_top15
FROM (
    SELECT 'observed_quarters' AS column_name, observed_quarters::VARCHAR AS value_text,
           count(*) AS hours
    FROM build_hourly GROUP BY ALL
    UNION ALL
    SELECT column_name, value_text, count(*)
    FROM clean_hourly UNPIVOT (value_text FOR column_name IN (
        public_private, business_type, contract_type, detailed_type, province, city))
    GROUP BY ALL
)
