-- uses: baseline_hours
SELECT count(*) AS hours, count(*) FILTER (load_kwh_clean = 0) AS zero_hours,
       avg((load_kwh_clean = 0)::INTEGER) AS zero_share,
       quantile_cont(load_kwh_clean, 0.10) AS p10,
       quantile_cont(load_kwh_clean, 0.25) AS p25,
       quantile_cont(load_kwh_clean, 0.50) AS p50,
       quantile_cont(load_kwh_clean, 0.75) AS p75,
       quantile_cont(load_kwh_clean, 0.90) AS p90,
       quantile_cont(load_kwh_clean, 0.95) AS p95,
       quantile_cont(load_kwh_clean, 0.99) AS p99
FROM baseline_hours
