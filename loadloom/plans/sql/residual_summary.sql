-- uses: held_out_residuals
SELECT count(*) AS hours,
       avg(x) AS mean_residual, stddev_samp(x) AS std_residual, min(x) AS min_residual,
       quantile_cont(x, 0.25) AS q25_residual, quantile_cont(x, 0.5) AS median_residual,
       quantile_cont(x, 0.75) AS q75_residual, max(x) AS max_residual,
       if(count(*) > 2 AND min(x) = max(x), 0, skewness(x)) AS skewness
FROM (SELECT residual AS x FROM held_out_residuals)
