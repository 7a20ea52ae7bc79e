WITH clean AS ({clean_districts}),
c AS (
SELECT 'longitude' AS column_name, CASE WHEN count(*) >= 2 AND stddev_samp(longitude) > 0 AND stddev_samp(median_house_value) > 0 THEN greatest(-1.0, least(1.0, covar_samp(longitude, median_house_value) / (stddev_samp(longitude) * stddev_samp(median_house_value)))) END AS corr FROM clean
UNION ALL
SELECT 'latitude' AS column_name, CASE WHEN count(*) >= 2 AND stddev_samp(latitude) > 0 AND stddev_samp(median_house_value) > 0 THEN greatest(-1.0, least(1.0, covar_samp(latitude, median_house_value) / (stddev_samp(latitude) * stddev_samp(median_house_value)))) END AS corr FROM clean
UNION ALL
SELECT 'housing_median_age' AS column_name, CASE WHEN count(*) >= 2 AND stddev_samp(housing_median_age) > 0 AND stddev_samp(median_house_value) > 0 THEN greatest(-1.0, least(1.0, covar_samp(housing_median_age, median_house_value) / (stddev_samp(housing_median_age) * stddev_samp(median_house_value)))) END AS corr FROM clean
UNION ALL
SELECT 'total_rooms' AS column_name, CASE WHEN count(*) >= 2 AND stddev_samp(total_rooms) > 0 AND stddev_samp(median_house_value) > 0 THEN greatest(-1.0, least(1.0, covar_samp(total_rooms, median_house_value) / (stddev_samp(total_rooms) * stddev_samp(median_house_value)))) END AS corr FROM clean
UNION ALL
SELECT 'total_bedrooms' AS column_name, CASE WHEN count(*) >= 2 AND stddev_samp(total_bedrooms) > 0 AND stddev_samp(median_house_value) > 0 THEN greatest(-1.0, least(1.0, covar_samp(total_bedrooms, median_house_value) / (stddev_samp(total_bedrooms) * stddev_samp(median_house_value)))) END AS corr FROM clean
UNION ALL
SELECT 'population' AS column_name, CASE WHEN count(*) >= 2 AND stddev_samp(population) > 0 AND stddev_samp(median_house_value) > 0 THEN greatest(-1.0, least(1.0, covar_samp(population, median_house_value) / (stddev_samp(population) * stddev_samp(median_house_value)))) END AS corr FROM clean
UNION ALL
SELECT 'households' AS column_name, CASE WHEN count(*) >= 2 AND stddev_samp(households) > 0 AND stddev_samp(median_house_value) > 0 THEN greatest(-1.0, least(1.0, covar_samp(households, median_house_value) / (stddev_samp(households) * stddev_samp(median_house_value)))) END AS corr FROM clean
UNION ALL
SELECT 'median_income' AS column_name, CASE WHEN count(*) >= 2 AND stddev_samp(median_income) > 0 AND stddev_samp(median_house_value) > 0 THEN greatest(-1.0, least(1.0, covar_samp(median_income, median_house_value) / (stddev_samp(median_income) * stddev_samp(median_house_value)))) END AS corr FROM clean
UNION ALL
SELECT 'median_house_value' AS column_name, CASE WHEN count(*) >= 2 AND stddev_samp(median_house_value) > 0 THEN 1.0 END AS corr FROM clean
UNION ALL
SELECT 'rooms_per_household' AS column_name, CASE WHEN count(*) >= 2 AND stddev_samp(rooms_per_household) > 0 AND stddev_samp(median_house_value) > 0 THEN greatest(-1.0, least(1.0, covar_samp(rooms_per_household, median_house_value) / (stddev_samp(rooms_per_household) * stddev_samp(median_house_value)))) END AS corr FROM clean
UNION ALL
SELECT 'bedrooms_per_room' AS column_name, CASE WHEN count(*) >= 2 AND stddev_samp(bedrooms_per_room) > 0 AND stddev_samp(median_house_value) > 0 THEN greatest(-1.0, least(1.0, covar_samp(bedrooms_per_room, median_house_value) / (stddev_samp(bedrooms_per_room) * stddev_samp(median_house_value)))) END AS corr FROM clean
UNION ALL
SELECT 'population_per_household' AS column_name, CASE WHEN count(*) >= 2 AND stddev_samp(population_per_household) > 0 AND stddev_samp(median_house_value) > 0 THEN greatest(-1.0, least(1.0, covar_samp(population_per_household, median_house_value) / (stddev_samp(population_per_household) * stddev_samp(median_house_value)))) END AS corr FROM clean
UNION ALL
SELECT 'log_median_income' AS column_name, CASE WHEN count(*) >= 2 AND stddev_samp(log_median_income) > 0 AND stddev_samp(median_house_value) > 0 THEN greatest(-1.0, least(1.0, covar_samp(log_median_income, median_house_value) / (stddev_samp(log_median_income) * stddev_samp(median_house_value)))) END AS corr FROM clean
)
SELECT column_name, corr, CAST(row_number() OVER (ORDER BY corr DESC NULLS LAST, column_name) AS INTEGER) AS rank FROM c
