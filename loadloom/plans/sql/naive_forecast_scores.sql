-- uses: forecast_errors
SELECT model, hours AS test_rows, mae, rmse, mape_pct, r2
FROM forecast_errors WHERE split_name = 'test'
