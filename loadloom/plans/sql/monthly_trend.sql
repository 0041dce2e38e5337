-- uses: baseline_hours
SELECT make_date(year, month, 1) AS month_start, count(*) AS hours, avg(load_kwh_clean) AS mean_kwh
FROM baseline_hours GROUP BY ALL
