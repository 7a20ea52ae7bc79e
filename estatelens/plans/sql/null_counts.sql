WITH clean AS ({clean_districts})
SELECT 'raw' AS stage, 'district_id' AS column_name, CAST(count_if(district_id IS NULL) AS BIGINT) AS n_null, CAST(count(*) AS BIGINT) AS n_rows FROM districts
UNION ALL
SELECT 'raw' AS stage, 'longitude' AS column_name, CAST(count_if((longitude IS NULL OR NOT isfinite(longitude))) AS BIGINT) AS n_null, CAST(count(*) AS BIGINT) AS n_rows FROM districts
UNION ALL
SELECT 'raw' AS stage, 'latitude' AS column_name, CAST(count_if((latitude IS NULL OR NOT isfinite(latitude))) AS BIGINT) AS n_null, CAST(count(*) AS BIGINT) AS n_rows FROM districts
UNION ALL
SELECT 'raw' AS stage, 'housing_median_age' AS column_name, CAST(count_if((housing_median_age IS NULL OR NOT isfinite(housing_median_age))) AS BIGINT) AS n_null, CAST(count(*) AS BIGINT) AS n_rows FROM districts
UNION ALL
SELECT 'raw' AS stage, 'total_rooms' AS column_name, CAST(count_if((total_rooms IS NULL OR NOT isfinite(total_rooms))) AS BIGINT) AS n_null, CAST(count(*) AS BIGINT) AS n_rows FROM districts
UNION ALL
SELECT 'raw' AS stage, 'total_bedrooms' AS column_name, CAST(count_if((total_bedrooms IS NULL OR NOT isfinite(total_bedrooms))) AS BIGINT) AS n_null, CAST(count(*) AS BIGINT) AS n_rows FROM districts
UNION ALL
SELECT 'raw' AS stage, 'population' AS column_name, CAST(count_if((population IS NULL OR NOT isfinite(population))) AS BIGINT) AS n_null, CAST(count(*) AS BIGINT) AS n_rows FROM districts
UNION ALL
SELECT 'raw' AS stage, 'households' AS column_name, CAST(count_if((households IS NULL OR NOT isfinite(households))) AS BIGINT) AS n_null, CAST(count(*) AS BIGINT) AS n_rows FROM districts
UNION ALL
SELECT 'raw' AS stage, 'median_income' AS column_name, CAST(count_if((median_income IS NULL OR NOT isfinite(median_income))) AS BIGINT) AS n_null, CAST(count(*) AS BIGINT) AS n_rows FROM districts
UNION ALL
SELECT 'raw' AS stage, 'median_house_value' AS column_name, CAST(count_if((median_house_value IS NULL OR NOT isfinite(median_house_value))) AS BIGINT) AS n_null, CAST(count(*) AS BIGINT) AS n_rows FROM districts
UNION ALL
SELECT 'raw' AS stage, 'ocean_proximity' AS column_name, CAST(count_if(ocean_proximity IS NULL) AS BIGINT) AS n_null, CAST(count(*) AS BIGINT) AS n_rows FROM districts
UNION ALL
SELECT 'clean', 'district_id', CAST(0 AS BIGINT), CAST((SELECT count(*) FROM clean) AS BIGINT)
UNION ALL
SELECT 'clean', 'longitude', CAST(0 AS BIGINT), CAST((SELECT count(*) FROM clean) AS BIGINT)
UNION ALL
SELECT 'clean', 'latitude', CAST(0 AS BIGINT), CAST((SELECT count(*) FROM clean) AS BIGINT)
UNION ALL
SELECT 'clean', 'housing_median_age', CAST(0 AS BIGINT), CAST((SELECT count(*) FROM clean) AS BIGINT)
UNION ALL
SELECT 'clean', 'total_rooms', CAST(0 AS BIGINT), CAST((SELECT count(*) FROM clean) AS BIGINT)
UNION ALL
SELECT 'clean', 'total_bedrooms', CAST(0 AS BIGINT), CAST((SELECT count(*) FROM clean) AS BIGINT)
UNION ALL
SELECT 'clean', 'population', CAST(0 AS BIGINT), CAST((SELECT count(*) FROM clean) AS BIGINT)
UNION ALL
SELECT 'clean', 'households', CAST(0 AS BIGINT), CAST((SELECT count(*) FROM clean) AS BIGINT)
UNION ALL
SELECT 'clean', 'median_income', CAST(0 AS BIGINT), CAST((SELECT count(*) FROM clean) AS BIGINT)
UNION ALL
SELECT 'clean', 'median_house_value', CAST(0 AS BIGINT), CAST((SELECT count(*) FROM clean) AS BIGINT)
UNION ALL
SELECT 'clean', 'ocean_proximity', CAST(0 AS BIGINT), CAST((SELECT count(*) FROM clean) AS BIGINT)
