-- uses: standard_stations, capped_load
SELECT customer_id,
       if(city IS NULL, -1,
          dense_rank() OVER (ORDER BY city NULLS LAST) - 1)::INTEGER AS city_code,
       if(public_private IS NULL, -1,
          dense_rank() OVER (ORDER BY public_private NULLS LAST) - 1)::INTEGER
           AS public_private_code,
       if(business_type IS NULL, -1,
          dense_rank() OVER (ORDER BY business_type NULLS LAST) - 1)::INTEGER AS business_type_code,
       (contract_power_kw::DOUBLE - min(contract_power_kw) OVER ())
           / coalesce(nullif(max(contract_power_kw::DOUBLE) OVER ()
                             - min(contract_power_kw) OVER (), 0), 1)
           AS contract_power_kw_norm,
       (total_quantity::DOUBLE - min(total_quantity) OVER ())
           / coalesce(nullif(max(total_quantity::DOUBLE) OVER ()
                             - min(total_quantity) OVER (), 0), 1)
           AS total_quantity_norm
FROM standard_stations SEMI JOIN capped_load USING (customer_id)
