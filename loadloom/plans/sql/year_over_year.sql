-- uses: baseline_hours
WITH yearly AS (
    SELECT year, count(*) AS hours, avg(load_kwh_clean) AS mean_kwh FROM baseline_hours GROUP BY ALL
)
SELECT y.*, 100 * (y.mean_kwh - p.mean_kwh) / nullif(p.mean_kwh, 0) AS change_pct
FROM yearly y LEFT JOIN yearly p ON p.year = y.year - 1
