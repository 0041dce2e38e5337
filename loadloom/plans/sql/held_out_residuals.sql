-- uses: naive_forecasts
-- The test rows with the error of the station-hour mean.
SELECT *, station_hour_mean AS predicted, target - station_hour_mean AS residual
FROM naive_forecasts WHERE split_name = 'test'
