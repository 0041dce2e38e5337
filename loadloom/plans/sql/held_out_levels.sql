-- uses: naive_demand_levels
-- The test rows, with whether their level was predicted.
SELECT *, predicted_level = demand_level AS is_right
FROM naive_demand_levels WHERE split_name = 'test'
