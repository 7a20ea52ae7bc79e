WITH clean AS ({clean_districts})
SELECT 'median_house_value' AS column_name, CAST(0.25 AS DOUBLE) AS q, quantile_cont(median_house_value, 0.25) AS value FROM clean
UNION ALL SELECT 'median_house_value', 0.5, quantile_cont(median_house_value, 0.5) FROM clean
UNION ALL SELECT 'median_house_value', 0.9, quantile_cont(median_house_value, 0.9) FROM clean
UNION ALL SELECT 'median_income', 0.7, quantile_cont(median_income, 0.7) FROM clean
UNION ALL SELECT 'rooms_per_household', 0.8, quantile_cont(rooms_per_household, 0.8) FROM clean
