-- uses: clean_hourly, baseline_hours
SELECT *, hours / nullif((SELECT count(*) FROM clean_hourly), 0) AS share
FROM (
    SELECT count(load_kwh_clean) AS with_load, count(*) - with_load AS without_load,
           count(*) FILTER (load_flag_outlier) AS outlier,
           count(*) FILTER (imputed_ffill) AS imputed, count(*) FILTER (is_dr_event) AS dr_event,
           count(*) FILTER (partial_hour) AS partial,
           (SELECT count(*) FROM baseline_hours) AS baseline
    FROM clean_hourly
) UNPIVOT (hours FOR category IN (COLUMNS(*)))
