SELECT 'longitude' AS col_a, 'longitude' AS col_b, CASE WHEN count_if(isfinite(longitude) AND isfinite(longitude)) >= 2 AND stddev_samp(CASE WHEN isfinite(longitude) AND isfinite(longitude) THEN longitude END) > 0 THEN 1.0 END AS corr, CAST(count_if(isfinite(longitude) AND isfinite(longitude)) AS BIGINT) AS n_pairs FROM districts
UNION ALL
SELECT 'longitude' AS col_a, 'latitude' AS col_b, CASE WHEN count_if(isfinite(longitude) AND isfinite(latitude)) >= 2 AND stddev_samp(CASE WHEN isfinite(longitude) AND isfinite(latitude) THEN longitude END) > 0 AND stddev_samp(CASE WHEN isfinite(longitude) AND isfinite(latitude) THEN latitude END) > 0 THEN greatest(-1.0, least(1.0, covar_samp(CASE WHEN isfinite(longitude) AND isfinite(latitude) THEN longitude END, CASE WHEN isfinite(longitude) AND isfinite(latitude) THEN latitude END) / (stddev_samp(CASE WHEN isfinite(longitude) AND isfinite(latitude) THEN longitude END) * stddev_samp(CASE WHEN isfinite(longitude) AND isfinite(latitude) THEN latitude END)))) END AS corr, CAST(count_if(isfinite(longitude) AND isfinite(latitude)) AS BIGINT) AS n_pairs FROM districts
UNION ALL
SELECT 'longitude' AS col_a, 'housing_median_age' AS col_b, CASE WHEN count_if(isfinite(longitude) AND isfinite(housing_median_age)) >= 2 AND stddev_samp(CASE WHEN isfinite(longitude) AND isfinite(housing_median_age) THEN longitude END) > 0 AND stddev_samp(CASE WHEN isfinite(longitude) AND isfinite(housing_median_age) THEN housing_median_age END) > 0 THEN greatest(-1.0, least(1.0, covar_samp(CASE WHEN isfinite(longitude) AND isfinite(housing_median_age) THEN longitude END, CASE WHEN isfinite(longitude) AND isfinite(housing_median_age) THEN housing_median_age END) / (stddev_samp(CASE WHEN isfinite(longitude) AND isfinite(housing_median_age) THEN longitude END) * stddev_samp(CASE WHEN isfinite(longitude) AND isfinite(housing_median_age) THEN housing_median_age END)))) END AS corr, CAST(count_if(isfinite(longitude) AND isfinite(housing_median_age)) AS BIGINT) AS n_pairs FROM districts
UNION ALL
SELECT 'longitude' AS col_a, 'total_rooms' AS col_b, CASE WHEN count_if(isfinite(longitude) AND isfinite(total_rooms)) >= 2 AND stddev_samp(CASE WHEN isfinite(longitude) AND isfinite(total_rooms) THEN longitude END) > 0 AND stddev_samp(CASE WHEN isfinite(longitude) AND isfinite(total_rooms) THEN total_rooms END) > 0 THEN greatest(-1.0, least(1.0, covar_samp(CASE WHEN isfinite(longitude) AND isfinite(total_rooms) THEN longitude END, CASE WHEN isfinite(longitude) AND isfinite(total_rooms) THEN total_rooms END) / (stddev_samp(CASE WHEN isfinite(longitude) AND isfinite(total_rooms) THEN longitude END) * stddev_samp(CASE WHEN isfinite(longitude) AND isfinite(total_rooms) THEN total_rooms END)))) END AS corr, CAST(count_if(isfinite(longitude) AND isfinite(total_rooms)) AS BIGINT) AS n_pairs FROM districts
UNION ALL
SELECT 'longitude' AS col_a, 'total_bedrooms' AS col_b, CASE WHEN count_if(isfinite(longitude) AND isfinite(total_bedrooms)) >= 2 AND stddev_samp(CASE WHEN isfinite(longitude) AND isfinite(total_bedrooms) THEN longitude END) > 0 AND stddev_samp(CASE WHEN isfinite(longitude) AND isfinite(total_bedrooms) THEN total_bedrooms END) > 0 THEN greatest(-1.0, least(1.0, covar_samp(CASE WHEN isfinite(longitude) AND isfinite(total_bedrooms) THEN longitude END, CASE WHEN isfinite(longitude) AND isfinite(total_bedrooms) THEN total_bedrooms END) / (stddev_samp(CASE WHEN isfinite(longitude) AND isfinite(total_bedrooms) THEN longitude END) * stddev_samp(CASE WHEN isfinite(longitude) AND isfinite(total_bedrooms) THEN total_bedrooms END)))) END AS corr, CAST(count_if(isfinite(longitude) AND isfinite(total_bedrooms)) AS BIGINT) AS n_pairs FROM districts
UNION ALL
SELECT 'longitude' AS col_a, 'population' AS col_b, CASE WHEN count_if(isfinite(longitude) AND isfinite(population)) >= 2 AND stddev_samp(CASE WHEN isfinite(longitude) AND isfinite(population) THEN longitude END) > 0 AND stddev_samp(CASE WHEN isfinite(longitude) AND isfinite(population) THEN population END) > 0 THEN greatest(-1.0, least(1.0, covar_samp(CASE WHEN isfinite(longitude) AND isfinite(population) THEN longitude END, CASE WHEN isfinite(longitude) AND isfinite(population) THEN population END) / (stddev_samp(CASE WHEN isfinite(longitude) AND isfinite(population) THEN longitude END) * stddev_samp(CASE WHEN isfinite(longitude) AND isfinite(population) THEN population END)))) END AS corr, CAST(count_if(isfinite(longitude) AND isfinite(population)) AS BIGINT) AS n_pairs FROM districts
UNION ALL
SELECT 'longitude' AS col_a, 'households' AS col_b, CASE WHEN count_if(isfinite(longitude) AND isfinite(households)) >= 2 AND stddev_samp(CASE WHEN isfinite(longitude) AND isfinite(households) THEN longitude END) > 0 AND stddev_samp(CASE WHEN isfinite(longitude) AND isfinite(households) THEN households END) > 0 THEN greatest(-1.0, least(1.0, covar_samp(CASE WHEN isfinite(longitude) AND isfinite(households) THEN longitude END, CASE WHEN isfinite(longitude) AND isfinite(households) THEN households END) / (stddev_samp(CASE WHEN isfinite(longitude) AND isfinite(households) THEN longitude END) * stddev_samp(CASE WHEN isfinite(longitude) AND isfinite(households) THEN households END)))) END AS corr, CAST(count_if(isfinite(longitude) AND isfinite(households)) AS BIGINT) AS n_pairs FROM districts
UNION ALL
SELECT 'longitude' AS col_a, 'median_income' AS col_b, CASE WHEN count_if(isfinite(longitude) AND isfinite(median_income)) >= 2 AND stddev_samp(CASE WHEN isfinite(longitude) AND isfinite(median_income) THEN longitude END) > 0 AND stddev_samp(CASE WHEN isfinite(longitude) AND isfinite(median_income) THEN median_income END) > 0 THEN greatest(-1.0, least(1.0, covar_samp(CASE WHEN isfinite(longitude) AND isfinite(median_income) THEN longitude END, CASE WHEN isfinite(longitude) AND isfinite(median_income) THEN median_income END) / (stddev_samp(CASE WHEN isfinite(longitude) AND isfinite(median_income) THEN longitude END) * stddev_samp(CASE WHEN isfinite(longitude) AND isfinite(median_income) THEN median_income END)))) END AS corr, CAST(count_if(isfinite(longitude) AND isfinite(median_income)) AS BIGINT) AS n_pairs FROM districts
UNION ALL
SELECT 'longitude' AS col_a, 'median_house_value' AS col_b, CASE WHEN count_if(isfinite(longitude) AND isfinite(median_house_value)) >= 2 AND stddev_samp(CASE WHEN isfinite(longitude) AND isfinite(median_house_value) THEN longitude END) > 0 AND stddev_samp(CASE WHEN isfinite(longitude) AND isfinite(median_house_value) THEN median_house_value END) > 0 THEN greatest(-1.0, least(1.0, covar_samp(CASE WHEN isfinite(longitude) AND isfinite(median_house_value) THEN longitude END, CASE WHEN isfinite(longitude) AND isfinite(median_house_value) THEN median_house_value END) / (stddev_samp(CASE WHEN isfinite(longitude) AND isfinite(median_house_value) THEN longitude END) * stddev_samp(CASE WHEN isfinite(longitude) AND isfinite(median_house_value) THEN median_house_value END)))) END AS corr, CAST(count_if(isfinite(longitude) AND isfinite(median_house_value)) AS BIGINT) AS n_pairs FROM districts
UNION ALL
SELECT 'latitude' AS col_a, 'longitude' AS col_b, CASE WHEN count_if(isfinite(latitude) AND isfinite(longitude)) >= 2 AND stddev_samp(CASE WHEN isfinite(latitude) AND isfinite(longitude) THEN latitude END) > 0 AND stddev_samp(CASE WHEN isfinite(latitude) AND isfinite(longitude) THEN longitude END) > 0 THEN greatest(-1.0, least(1.0, covar_samp(CASE WHEN isfinite(latitude) AND isfinite(longitude) THEN latitude END, CASE WHEN isfinite(latitude) AND isfinite(longitude) THEN longitude END) / (stddev_samp(CASE WHEN isfinite(latitude) AND isfinite(longitude) THEN latitude END) * stddev_samp(CASE WHEN isfinite(latitude) AND isfinite(longitude) THEN longitude END)))) END AS corr, CAST(count_if(isfinite(latitude) AND isfinite(longitude)) AS BIGINT) AS n_pairs FROM districts
UNION ALL
SELECT 'latitude' AS col_a, 'latitude' AS col_b, CASE WHEN count_if(isfinite(latitude) AND isfinite(latitude)) >= 2 AND stddev_samp(CASE WHEN isfinite(latitude) AND isfinite(latitude) THEN latitude END) > 0 THEN 1.0 END AS corr, CAST(count_if(isfinite(latitude) AND isfinite(latitude)) AS BIGINT) AS n_pairs FROM districts
UNION ALL
SELECT 'latitude' AS col_a, 'housing_median_age' AS col_b, CASE WHEN count_if(isfinite(latitude) AND isfinite(housing_median_age)) >= 2 AND stddev_samp(CASE WHEN isfinite(latitude) AND isfinite(housing_median_age) THEN latitude END) > 0 AND stddev_samp(CASE WHEN isfinite(latitude) AND isfinite(housing_median_age) THEN housing_median_age END) > 0 THEN greatest(-1.0, least(1.0, covar_samp(CASE WHEN isfinite(latitude) AND isfinite(housing_median_age) THEN latitude END, CASE WHEN isfinite(latitude) AND isfinite(housing_median_age) THEN housing_median_age END) / (stddev_samp(CASE WHEN isfinite(latitude) AND isfinite(housing_median_age) THEN latitude END) * stddev_samp(CASE WHEN isfinite(latitude) AND isfinite(housing_median_age) THEN housing_median_age END)))) END AS corr, CAST(count_if(isfinite(latitude) AND isfinite(housing_median_age)) AS BIGINT) AS n_pairs FROM districts
UNION ALL
SELECT 'latitude' AS col_a, 'total_rooms' AS col_b, CASE WHEN count_if(isfinite(latitude) AND isfinite(total_rooms)) >= 2 AND stddev_samp(CASE WHEN isfinite(latitude) AND isfinite(total_rooms) THEN latitude END) > 0 AND stddev_samp(CASE WHEN isfinite(latitude) AND isfinite(total_rooms) THEN total_rooms END) > 0 THEN greatest(-1.0, least(1.0, covar_samp(CASE WHEN isfinite(latitude) AND isfinite(total_rooms) THEN latitude END, CASE WHEN isfinite(latitude) AND isfinite(total_rooms) THEN total_rooms END) / (stddev_samp(CASE WHEN isfinite(latitude) AND isfinite(total_rooms) THEN latitude END) * stddev_samp(CASE WHEN isfinite(latitude) AND isfinite(total_rooms) THEN total_rooms END)))) END AS corr, CAST(count_if(isfinite(latitude) AND isfinite(total_rooms)) AS BIGINT) AS n_pairs FROM districts
UNION ALL
SELECT 'latitude' AS col_a, 'total_bedrooms' AS col_b, CASE WHEN count_if(isfinite(latitude) AND isfinite(total_bedrooms)) >= 2 AND stddev_samp(CASE WHEN isfinite(latitude) AND isfinite(total_bedrooms) THEN latitude END) > 0 AND stddev_samp(CASE WHEN isfinite(latitude) AND isfinite(total_bedrooms) THEN total_bedrooms END) > 0 THEN greatest(-1.0, least(1.0, covar_samp(CASE WHEN isfinite(latitude) AND isfinite(total_bedrooms) THEN latitude END, CASE WHEN isfinite(latitude) AND isfinite(total_bedrooms) THEN total_bedrooms END) / (stddev_samp(CASE WHEN isfinite(latitude) AND isfinite(total_bedrooms) THEN latitude END) * stddev_samp(CASE WHEN isfinite(latitude) AND isfinite(total_bedrooms) THEN total_bedrooms END)))) END AS corr, CAST(count_if(isfinite(latitude) AND isfinite(total_bedrooms)) AS BIGINT) AS n_pairs FROM districts
UNION ALL
SELECT 'latitude' AS col_a, 'population' AS col_b, CASE WHEN count_if(isfinite(latitude) AND isfinite(population)) >= 2 AND stddev_samp(CASE WHEN isfinite(latitude) AND isfinite(population) THEN latitude END) > 0 AND stddev_samp(CASE WHEN isfinite(latitude) AND isfinite(population) THEN population END) > 0 THEN greatest(-1.0, least(1.0, covar_samp(CASE WHEN isfinite(latitude) AND isfinite(population) THEN latitude END, CASE WHEN isfinite(latitude) AND isfinite(population) THEN population END) / (stddev_samp(CASE WHEN isfinite(latitude) AND isfinite(population) THEN latitude END) * stddev_samp(CASE WHEN isfinite(latitude) AND isfinite(population) THEN population END)))) END AS corr, CAST(count_if(isfinite(latitude) AND isfinite(population)) AS BIGINT) AS n_pairs FROM districts
UNION ALL
SELECT 'latitude' AS col_a, 'households' AS col_b, CASE WHEN count_if(isfinite(latitude) AND isfinite(households)) >= 2 AND stddev_samp(CASE WHEN isfinite(latitude) AND isfinite(households) THEN latitude END) > 0 AND stddev_samp(CASE WHEN isfinite(latitude) AND isfinite(households) THEN households END) > 0 THEN greatest(-1.0, least(1.0, covar_samp(CASE WHEN isfinite(latitude) AND isfinite(households) THEN latitude END, CASE WHEN isfinite(latitude) AND isfinite(households) THEN households END) / (stddev_samp(CASE WHEN isfinite(latitude) AND isfinite(households) THEN latitude END) * stddev_samp(CASE WHEN isfinite(latitude) AND isfinite(households) THEN households END)))) END AS corr, CAST(count_if(isfinite(latitude) AND isfinite(households)) AS BIGINT) AS n_pairs FROM districts
UNION ALL
SELECT 'latitude' AS col_a, 'median_income' AS col_b, CASE WHEN count_if(isfinite(latitude) AND isfinite(median_income)) >= 2 AND stddev_samp(CASE WHEN isfinite(latitude) AND isfinite(median_income) THEN latitude END) > 0 AND stddev_samp(CASE WHEN isfinite(latitude) AND isfinite(median_income) THEN median_income END) > 0 THEN greatest(-1.0, least(1.0, covar_samp(CASE WHEN isfinite(latitude) AND isfinite(median_income) THEN latitude END, CASE WHEN isfinite(latitude) AND isfinite(median_income) THEN median_income END) / (stddev_samp(CASE WHEN isfinite(latitude) AND isfinite(median_income) THEN latitude END) * stddev_samp(CASE WHEN isfinite(latitude) AND isfinite(median_income) THEN median_income END)))) END AS corr, CAST(count_if(isfinite(latitude) AND isfinite(median_income)) AS BIGINT) AS n_pairs FROM districts
UNION ALL
SELECT 'latitude' AS col_a, 'median_house_value' AS col_b, CASE WHEN count_if(isfinite(latitude) AND isfinite(median_house_value)) >= 2 AND stddev_samp(CASE WHEN isfinite(latitude) AND isfinite(median_house_value) THEN latitude END) > 0 AND stddev_samp(CASE WHEN isfinite(latitude) AND isfinite(median_house_value) THEN median_house_value END) > 0 THEN greatest(-1.0, least(1.0, covar_samp(CASE WHEN isfinite(latitude) AND isfinite(median_house_value) THEN latitude END, CASE WHEN isfinite(latitude) AND isfinite(median_house_value) THEN median_house_value END) / (stddev_samp(CASE WHEN isfinite(latitude) AND isfinite(median_house_value) THEN latitude END) * stddev_samp(CASE WHEN isfinite(latitude) AND isfinite(median_house_value) THEN median_house_value END)))) END AS corr, CAST(count_if(isfinite(latitude) AND isfinite(median_house_value)) AS BIGINT) AS n_pairs FROM districts
UNION ALL
SELECT 'housing_median_age' AS col_a, 'longitude' AS col_b, CASE WHEN count_if(isfinite(housing_median_age) AND isfinite(longitude)) >= 2 AND stddev_samp(CASE WHEN isfinite(housing_median_age) AND isfinite(longitude) THEN housing_median_age END) > 0 AND stddev_samp(CASE WHEN isfinite(housing_median_age) AND isfinite(longitude) THEN longitude END) > 0 THEN greatest(-1.0, least(1.0, covar_samp(CASE WHEN isfinite(housing_median_age) AND isfinite(longitude) THEN housing_median_age END, CASE WHEN isfinite(housing_median_age) AND isfinite(longitude) THEN longitude END) / (stddev_samp(CASE WHEN isfinite(housing_median_age) AND isfinite(longitude) THEN housing_median_age END) * stddev_samp(CASE WHEN isfinite(housing_median_age) AND isfinite(longitude) THEN longitude END)))) END AS corr, CAST(count_if(isfinite(housing_median_age) AND isfinite(longitude)) AS BIGINT) AS n_pairs FROM districts
UNION ALL
SELECT 'housing_median_age' AS col_a, 'latitude' AS col_b, CASE WHEN count_if(isfinite(housing_median_age) AND isfinite(latitude)) >= 2 AND stddev_samp(CASE WHEN isfinite(housing_median_age) AND isfinite(latitude) THEN housing_median_age END) > 0 AND stddev_samp(CASE WHEN isfinite(housing_median_age) AND isfinite(latitude) THEN latitude END) > 0 THEN greatest(-1.0, least(1.0, covar_samp(CASE WHEN isfinite(housing_median_age) AND isfinite(latitude) THEN housing_median_age END, CASE WHEN isfinite(housing_median_age) AND isfinite(latitude) THEN latitude END) / (stddev_samp(CASE WHEN isfinite(housing_median_age) AND isfinite(latitude) THEN housing_median_age END) * stddev_samp(CASE WHEN isfinite(housing_median_age) AND isfinite(latitude) THEN latitude END)))) END AS corr, CAST(count_if(isfinite(housing_median_age) AND isfinite(latitude)) AS BIGINT) AS n_pairs FROM districts
UNION ALL
SELECT 'housing_median_age' AS col_a, 'housing_median_age' AS col_b, CASE WHEN count_if(isfinite(housing_median_age) AND isfinite(housing_median_age)) >= 2 AND stddev_samp(CASE WHEN isfinite(housing_median_age) AND isfinite(housing_median_age) THEN housing_median_age END) > 0 THEN 1.0 END AS corr, CAST(count_if(isfinite(housing_median_age) AND isfinite(housing_median_age)) AS BIGINT) AS n_pairs FROM districts
UNION ALL
SELECT 'housing_median_age' AS col_a, 'total_rooms' AS col_b, CASE WHEN count_if(isfinite(housing_median_age) AND isfinite(total_rooms)) >= 2 AND stddev_samp(CASE WHEN isfinite(housing_median_age) AND isfinite(total_rooms) THEN housing_median_age END) > 0 AND stddev_samp(CASE WHEN isfinite(housing_median_age) AND isfinite(total_rooms) THEN total_rooms END) > 0 THEN greatest(-1.0, least(1.0, covar_samp(CASE WHEN isfinite(housing_median_age) AND isfinite(total_rooms) THEN housing_median_age END, CASE WHEN isfinite(housing_median_age) AND isfinite(total_rooms) THEN total_rooms END) / (stddev_samp(CASE WHEN isfinite(housing_median_age) AND isfinite(total_rooms) THEN housing_median_age END) * stddev_samp(CASE WHEN isfinite(housing_median_age) AND isfinite(total_rooms) THEN total_rooms END)))) END AS corr, CAST(count_if(isfinite(housing_median_age) AND isfinite(total_rooms)) AS BIGINT) AS n_pairs FROM districts
UNION ALL
SELECT 'housing_median_age' AS col_a, 'total_bedrooms' AS col_b, CASE WHEN count_if(isfinite(housing_median_age) AND isfinite(total_bedrooms)) >= 2 AND stddev_samp(CASE WHEN isfinite(housing_median_age) AND isfinite(total_bedrooms) THEN housing_median_age END) > 0 AND stddev_samp(CASE WHEN isfinite(housing_median_age) AND isfinite(total_bedrooms) THEN total_bedrooms END) > 0 THEN greatest(-1.0, least(1.0, covar_samp(CASE WHEN isfinite(housing_median_age) AND isfinite(total_bedrooms) THEN housing_median_age END, CASE WHEN isfinite(housing_median_age) AND isfinite(total_bedrooms) THEN total_bedrooms END) / (stddev_samp(CASE WHEN isfinite(housing_median_age) AND isfinite(total_bedrooms) THEN housing_median_age END) * stddev_samp(CASE WHEN isfinite(housing_median_age) AND isfinite(total_bedrooms) THEN total_bedrooms END)))) END AS corr, CAST(count_if(isfinite(housing_median_age) AND isfinite(total_bedrooms)) AS BIGINT) AS n_pairs FROM districts
UNION ALL
SELECT 'housing_median_age' AS col_a, 'population' AS col_b, CASE WHEN count_if(isfinite(housing_median_age) AND isfinite(population)) >= 2 AND stddev_samp(CASE WHEN isfinite(housing_median_age) AND isfinite(population) THEN housing_median_age END) > 0 AND stddev_samp(CASE WHEN isfinite(housing_median_age) AND isfinite(population) THEN population END) > 0 THEN greatest(-1.0, least(1.0, covar_samp(CASE WHEN isfinite(housing_median_age) AND isfinite(population) THEN housing_median_age END, CASE WHEN isfinite(housing_median_age) AND isfinite(population) THEN population END) / (stddev_samp(CASE WHEN isfinite(housing_median_age) AND isfinite(population) THEN housing_median_age END) * stddev_samp(CASE WHEN isfinite(housing_median_age) AND isfinite(population) THEN population END)))) END AS corr, CAST(count_if(isfinite(housing_median_age) AND isfinite(population)) AS BIGINT) AS n_pairs FROM districts
UNION ALL
SELECT 'housing_median_age' AS col_a, 'households' AS col_b, CASE WHEN count_if(isfinite(housing_median_age) AND isfinite(households)) >= 2 AND stddev_samp(CASE WHEN isfinite(housing_median_age) AND isfinite(households) THEN housing_median_age END) > 0 AND stddev_samp(CASE WHEN isfinite(housing_median_age) AND isfinite(households) THEN households END) > 0 THEN greatest(-1.0, least(1.0, covar_samp(CASE WHEN isfinite(housing_median_age) AND isfinite(households) THEN housing_median_age END, CASE WHEN isfinite(housing_median_age) AND isfinite(households) THEN households END) / (stddev_samp(CASE WHEN isfinite(housing_median_age) AND isfinite(households) THEN housing_median_age END) * stddev_samp(CASE WHEN isfinite(housing_median_age) AND isfinite(households) THEN households END)))) END AS corr, CAST(count_if(isfinite(housing_median_age) AND isfinite(households)) AS BIGINT) AS n_pairs FROM districts
UNION ALL
SELECT 'housing_median_age' AS col_a, 'median_income' AS col_b, CASE WHEN count_if(isfinite(housing_median_age) AND isfinite(median_income)) >= 2 AND stddev_samp(CASE WHEN isfinite(housing_median_age) AND isfinite(median_income) THEN housing_median_age END) > 0 AND stddev_samp(CASE WHEN isfinite(housing_median_age) AND isfinite(median_income) THEN median_income END) > 0 THEN greatest(-1.0, least(1.0, covar_samp(CASE WHEN isfinite(housing_median_age) AND isfinite(median_income) THEN housing_median_age END, CASE WHEN isfinite(housing_median_age) AND isfinite(median_income) THEN median_income END) / (stddev_samp(CASE WHEN isfinite(housing_median_age) AND isfinite(median_income) THEN housing_median_age END) * stddev_samp(CASE WHEN isfinite(housing_median_age) AND isfinite(median_income) THEN median_income END)))) END AS corr, CAST(count_if(isfinite(housing_median_age) AND isfinite(median_income)) AS BIGINT) AS n_pairs FROM districts
UNION ALL
SELECT 'housing_median_age' AS col_a, 'median_house_value' AS col_b, CASE WHEN count_if(isfinite(housing_median_age) AND isfinite(median_house_value)) >= 2 AND stddev_samp(CASE WHEN isfinite(housing_median_age) AND isfinite(median_house_value) THEN housing_median_age END) > 0 AND stddev_samp(CASE WHEN isfinite(housing_median_age) AND isfinite(median_house_value) THEN median_house_value END) > 0 THEN greatest(-1.0, least(1.0, covar_samp(CASE WHEN isfinite(housing_median_age) AND isfinite(median_house_value) THEN housing_median_age END, CASE WHEN isfinite(housing_median_age) AND isfinite(median_house_value) THEN median_house_value END) / (stddev_samp(CASE WHEN isfinite(housing_median_age) AND isfinite(median_house_value) THEN housing_median_age END) * stddev_samp(CASE WHEN isfinite(housing_median_age) AND isfinite(median_house_value) THEN median_house_value END)))) END AS corr, CAST(count_if(isfinite(housing_median_age) AND isfinite(median_house_value)) AS BIGINT) AS n_pairs FROM districts
UNION ALL
SELECT 'total_rooms' AS col_a, 'longitude' AS col_b, CASE WHEN count_if(isfinite(total_rooms) AND isfinite(longitude)) >= 2 AND stddev_samp(CASE WHEN isfinite(total_rooms) AND isfinite(longitude) THEN total_rooms END) > 0 AND stddev_samp(CASE WHEN isfinite(total_rooms) AND isfinite(longitude) THEN longitude END) > 0 THEN greatest(-1.0, least(1.0, covar_samp(CASE WHEN isfinite(total_rooms) AND isfinite(longitude) THEN total_rooms END, CASE WHEN isfinite(total_rooms) AND isfinite(longitude) THEN longitude END) / (stddev_samp(CASE WHEN isfinite(total_rooms) AND isfinite(longitude) THEN total_rooms END) * stddev_samp(CASE WHEN isfinite(total_rooms) AND isfinite(longitude) THEN longitude END)))) END AS corr, CAST(count_if(isfinite(total_rooms) AND isfinite(longitude)) AS BIGINT) AS n_pairs FROM districts
UNION ALL
SELECT 'total_rooms' AS col_a, 'latitude' AS col_b, CASE WHEN count_if(isfinite(total_rooms) AND isfinite(latitude)) >= 2 AND stddev_samp(CASE WHEN isfinite(total_rooms) AND isfinite(latitude) THEN total_rooms END) > 0 AND stddev_samp(CASE WHEN isfinite(total_rooms) AND isfinite(latitude) THEN latitude END) > 0 THEN greatest(-1.0, least(1.0, covar_samp(CASE WHEN isfinite(total_rooms) AND isfinite(latitude) THEN total_rooms END, CASE WHEN isfinite(total_rooms) AND isfinite(latitude) THEN latitude END) / (stddev_samp(CASE WHEN isfinite(total_rooms) AND isfinite(latitude) THEN total_rooms END) * stddev_samp(CASE WHEN isfinite(total_rooms) AND isfinite(latitude) THEN latitude END)))) END AS corr, CAST(count_if(isfinite(total_rooms) AND isfinite(latitude)) AS BIGINT) AS n_pairs FROM districts
UNION ALL
SELECT 'total_rooms' AS col_a, 'housing_median_age' AS col_b, CASE WHEN count_if(isfinite(total_rooms) AND isfinite(housing_median_age)) >= 2 AND stddev_samp(CASE WHEN isfinite(total_rooms) AND isfinite(housing_median_age) THEN total_rooms END) > 0 AND stddev_samp(CASE WHEN isfinite(total_rooms) AND isfinite(housing_median_age) THEN housing_median_age END) > 0 THEN greatest(-1.0, least(1.0, covar_samp(CASE WHEN isfinite(total_rooms) AND isfinite(housing_median_age) THEN total_rooms END, CASE WHEN isfinite(total_rooms) AND isfinite(housing_median_age) THEN housing_median_age END) / (stddev_samp(CASE WHEN isfinite(total_rooms) AND isfinite(housing_median_age) THEN total_rooms END) * stddev_samp(CASE WHEN isfinite(total_rooms) AND isfinite(housing_median_age) THEN housing_median_age END)))) END AS corr, CAST(count_if(isfinite(total_rooms) AND isfinite(housing_median_age)) AS BIGINT) AS n_pairs FROM districts
UNION ALL
SELECT 'total_rooms' AS col_a, 'total_rooms' AS col_b, CASE WHEN count_if(isfinite(total_rooms) AND isfinite(total_rooms)) >= 2 AND stddev_samp(CASE WHEN isfinite(total_rooms) AND isfinite(total_rooms) THEN total_rooms END) > 0 THEN 1.0 END AS corr, CAST(count_if(isfinite(total_rooms) AND isfinite(total_rooms)) AS BIGINT) AS n_pairs FROM districts
UNION ALL
SELECT 'total_rooms' AS col_a, 'total_bedrooms' AS col_b, CASE WHEN count_if(isfinite(total_rooms) AND isfinite(total_bedrooms)) >= 2 AND stddev_samp(CASE WHEN isfinite(total_rooms) AND isfinite(total_bedrooms) THEN total_rooms END) > 0 AND stddev_samp(CASE WHEN isfinite(total_rooms) AND isfinite(total_bedrooms) THEN total_bedrooms END) > 0 THEN greatest(-1.0, least(1.0, covar_samp(CASE WHEN isfinite(total_rooms) AND isfinite(total_bedrooms) THEN total_rooms END, CASE WHEN isfinite(total_rooms) AND isfinite(total_bedrooms) THEN total_bedrooms END) / (stddev_samp(CASE WHEN isfinite(total_rooms) AND isfinite(total_bedrooms) THEN total_rooms END) * stddev_samp(CASE WHEN isfinite(total_rooms) AND isfinite(total_bedrooms) THEN total_bedrooms END)))) END AS corr, CAST(count_if(isfinite(total_rooms) AND isfinite(total_bedrooms)) AS BIGINT) AS n_pairs FROM districts
UNION ALL
SELECT 'total_rooms' AS col_a, 'population' AS col_b, CASE WHEN count_if(isfinite(total_rooms) AND isfinite(population)) >= 2 AND stddev_samp(CASE WHEN isfinite(total_rooms) AND isfinite(population) THEN total_rooms END) > 0 AND stddev_samp(CASE WHEN isfinite(total_rooms) AND isfinite(population) THEN population END) > 0 THEN greatest(-1.0, least(1.0, covar_samp(CASE WHEN isfinite(total_rooms) AND isfinite(population) THEN total_rooms END, CASE WHEN isfinite(total_rooms) AND isfinite(population) THEN population END) / (stddev_samp(CASE WHEN isfinite(total_rooms) AND isfinite(population) THEN total_rooms END) * stddev_samp(CASE WHEN isfinite(total_rooms) AND isfinite(population) THEN population END)))) END AS corr, CAST(count_if(isfinite(total_rooms) AND isfinite(population)) AS BIGINT) AS n_pairs FROM districts
UNION ALL
SELECT 'total_rooms' AS col_a, 'households' AS col_b, CASE WHEN count_if(isfinite(total_rooms) AND isfinite(households)) >= 2 AND stddev_samp(CASE WHEN isfinite(total_rooms) AND isfinite(households) THEN total_rooms END) > 0 AND stddev_samp(CASE WHEN isfinite(total_rooms) AND isfinite(households) THEN households END) > 0 THEN greatest(-1.0, least(1.0, covar_samp(CASE WHEN isfinite(total_rooms) AND isfinite(households) THEN total_rooms END, CASE WHEN isfinite(total_rooms) AND isfinite(households) THEN households END) / (stddev_samp(CASE WHEN isfinite(total_rooms) AND isfinite(households) THEN total_rooms END) * stddev_samp(CASE WHEN isfinite(total_rooms) AND isfinite(households) THEN households END)))) END AS corr, CAST(count_if(isfinite(total_rooms) AND isfinite(households)) AS BIGINT) AS n_pairs FROM districts
UNION ALL
SELECT 'total_rooms' AS col_a, 'median_income' AS col_b, CASE WHEN count_if(isfinite(total_rooms) AND isfinite(median_income)) >= 2 AND stddev_samp(CASE WHEN isfinite(total_rooms) AND isfinite(median_income) THEN total_rooms END) > 0 AND stddev_samp(CASE WHEN isfinite(total_rooms) AND isfinite(median_income) THEN median_income END) > 0 THEN greatest(-1.0, least(1.0, covar_samp(CASE WHEN isfinite(total_rooms) AND isfinite(median_income) THEN total_rooms END, CASE WHEN isfinite(total_rooms) AND isfinite(median_income) THEN median_income END) / (stddev_samp(CASE WHEN isfinite(total_rooms) AND isfinite(median_income) THEN total_rooms END) * stddev_samp(CASE WHEN isfinite(total_rooms) AND isfinite(median_income) THEN median_income END)))) END AS corr, CAST(count_if(isfinite(total_rooms) AND isfinite(median_income)) AS BIGINT) AS n_pairs FROM districts
UNION ALL
SELECT 'total_rooms' AS col_a, 'median_house_value' AS col_b, CASE WHEN count_if(isfinite(total_rooms) AND isfinite(median_house_value)) >= 2 AND stddev_samp(CASE WHEN isfinite(total_rooms) AND isfinite(median_house_value) THEN total_rooms END) > 0 AND stddev_samp(CASE WHEN isfinite(total_rooms) AND isfinite(median_house_value) THEN median_house_value END) > 0 THEN greatest(-1.0, least(1.0, covar_samp(CASE WHEN isfinite(total_rooms) AND isfinite(median_house_value) THEN total_rooms END, CASE WHEN isfinite(total_rooms) AND isfinite(median_house_value) THEN median_house_value END) / (stddev_samp(CASE WHEN isfinite(total_rooms) AND isfinite(median_house_value) THEN total_rooms END) * stddev_samp(CASE WHEN isfinite(total_rooms) AND isfinite(median_house_value) THEN median_house_value END)))) END AS corr, CAST(count_if(isfinite(total_rooms) AND isfinite(median_house_value)) AS BIGINT) AS n_pairs FROM districts
UNION ALL
SELECT 'total_bedrooms' AS col_a, 'longitude' AS col_b, CASE WHEN count_if(isfinite(total_bedrooms) AND isfinite(longitude)) >= 2 AND stddev_samp(CASE WHEN isfinite(total_bedrooms) AND isfinite(longitude) THEN total_bedrooms END) > 0 AND stddev_samp(CASE WHEN isfinite(total_bedrooms) AND isfinite(longitude) THEN longitude END) > 0 THEN greatest(-1.0, least(1.0, covar_samp(CASE WHEN isfinite(total_bedrooms) AND isfinite(longitude) THEN total_bedrooms END, CASE WHEN isfinite(total_bedrooms) AND isfinite(longitude) THEN longitude END) / (stddev_samp(CASE WHEN isfinite(total_bedrooms) AND isfinite(longitude) THEN total_bedrooms END) * stddev_samp(CASE WHEN isfinite(total_bedrooms) AND isfinite(longitude) THEN longitude END)))) END AS corr, CAST(count_if(isfinite(total_bedrooms) AND isfinite(longitude)) AS BIGINT) AS n_pairs FROM districts
UNION ALL
SELECT 'total_bedrooms' AS col_a, 'latitude' AS col_b, CASE WHEN count_if(isfinite(total_bedrooms) AND isfinite(latitude)) >= 2 AND stddev_samp(CASE WHEN isfinite(total_bedrooms) AND isfinite(latitude) THEN total_bedrooms END) > 0 AND stddev_samp(CASE WHEN isfinite(total_bedrooms) AND isfinite(latitude) THEN latitude END) > 0 THEN greatest(-1.0, least(1.0, covar_samp(CASE WHEN isfinite(total_bedrooms) AND isfinite(latitude) THEN total_bedrooms END, CASE WHEN isfinite(total_bedrooms) AND isfinite(latitude) THEN latitude END) / (stddev_samp(CASE WHEN isfinite(total_bedrooms) AND isfinite(latitude) THEN total_bedrooms END) * stddev_samp(CASE WHEN isfinite(total_bedrooms) AND isfinite(latitude) THEN latitude END)))) END AS corr, CAST(count_if(isfinite(total_bedrooms) AND isfinite(latitude)) AS BIGINT) AS n_pairs FROM districts
UNION ALL
SELECT 'total_bedrooms' AS col_a, 'housing_median_age' AS col_b, CASE WHEN count_if(isfinite(total_bedrooms) AND isfinite(housing_median_age)) >= 2 AND stddev_samp(CASE WHEN isfinite(total_bedrooms) AND isfinite(housing_median_age) THEN total_bedrooms END) > 0 AND stddev_samp(CASE WHEN isfinite(total_bedrooms) AND isfinite(housing_median_age) THEN housing_median_age END) > 0 THEN greatest(-1.0, least(1.0, covar_samp(CASE WHEN isfinite(total_bedrooms) AND isfinite(housing_median_age) THEN total_bedrooms END, CASE WHEN isfinite(total_bedrooms) AND isfinite(housing_median_age) THEN housing_median_age END) / (stddev_samp(CASE WHEN isfinite(total_bedrooms) AND isfinite(housing_median_age) THEN total_bedrooms END) * stddev_samp(CASE WHEN isfinite(total_bedrooms) AND isfinite(housing_median_age) THEN housing_median_age END)))) END AS corr, CAST(count_if(isfinite(total_bedrooms) AND isfinite(housing_median_age)) AS BIGINT) AS n_pairs FROM districts
UNION ALL
SELECT 'total_bedrooms' AS col_a, 'total_rooms' AS col_b, CASE WHEN count_if(isfinite(total_bedrooms) AND isfinite(total_rooms)) >= 2 AND stddev_samp(CASE WHEN isfinite(total_bedrooms) AND isfinite(total_rooms) THEN total_bedrooms END) > 0 AND stddev_samp(CASE WHEN isfinite(total_bedrooms) AND isfinite(total_rooms) THEN total_rooms END) > 0 THEN greatest(-1.0, least(1.0, covar_samp(CASE WHEN isfinite(total_bedrooms) AND isfinite(total_rooms) THEN total_bedrooms END, CASE WHEN isfinite(total_bedrooms) AND isfinite(total_rooms) THEN total_rooms END) / (stddev_samp(CASE WHEN isfinite(total_bedrooms) AND isfinite(total_rooms) THEN total_bedrooms END) * stddev_samp(CASE WHEN isfinite(total_bedrooms) AND isfinite(total_rooms) THEN total_rooms END)))) END AS corr, CAST(count_if(isfinite(total_bedrooms) AND isfinite(total_rooms)) AS BIGINT) AS n_pairs FROM districts
UNION ALL
SELECT 'total_bedrooms' AS col_a, 'total_bedrooms' AS col_b, CASE WHEN count_if(isfinite(total_bedrooms) AND isfinite(total_bedrooms)) >= 2 AND stddev_samp(CASE WHEN isfinite(total_bedrooms) AND isfinite(total_bedrooms) THEN total_bedrooms END) > 0 THEN 1.0 END AS corr, CAST(count_if(isfinite(total_bedrooms) AND isfinite(total_bedrooms)) AS BIGINT) AS n_pairs FROM districts
UNION ALL
SELECT 'total_bedrooms' AS col_a, 'population' AS col_b, CASE WHEN count_if(isfinite(total_bedrooms) AND isfinite(population)) >= 2 AND stddev_samp(CASE WHEN isfinite(total_bedrooms) AND isfinite(population) THEN total_bedrooms END) > 0 AND stddev_samp(CASE WHEN isfinite(total_bedrooms) AND isfinite(population) THEN population END) > 0 THEN greatest(-1.0, least(1.0, covar_samp(CASE WHEN isfinite(total_bedrooms) AND isfinite(population) THEN total_bedrooms END, CASE WHEN isfinite(total_bedrooms) AND isfinite(population) THEN population END) / (stddev_samp(CASE WHEN isfinite(total_bedrooms) AND isfinite(population) THEN total_bedrooms END) * stddev_samp(CASE WHEN isfinite(total_bedrooms) AND isfinite(population) THEN population END)))) END AS corr, CAST(count_if(isfinite(total_bedrooms) AND isfinite(population)) AS BIGINT) AS n_pairs FROM districts
UNION ALL
SELECT 'total_bedrooms' AS col_a, 'households' AS col_b, CASE WHEN count_if(isfinite(total_bedrooms) AND isfinite(households)) >= 2 AND stddev_samp(CASE WHEN isfinite(total_bedrooms) AND isfinite(households) THEN total_bedrooms END) > 0 AND stddev_samp(CASE WHEN isfinite(total_bedrooms) AND isfinite(households) THEN households END) > 0 THEN greatest(-1.0, least(1.0, covar_samp(CASE WHEN isfinite(total_bedrooms) AND isfinite(households) THEN total_bedrooms END, CASE WHEN isfinite(total_bedrooms) AND isfinite(households) THEN households END) / (stddev_samp(CASE WHEN isfinite(total_bedrooms) AND isfinite(households) THEN total_bedrooms END) * stddev_samp(CASE WHEN isfinite(total_bedrooms) AND isfinite(households) THEN households END)))) END AS corr, CAST(count_if(isfinite(total_bedrooms) AND isfinite(households)) AS BIGINT) AS n_pairs FROM districts
UNION ALL
SELECT 'total_bedrooms' AS col_a, 'median_income' AS col_b, CASE WHEN count_if(isfinite(total_bedrooms) AND isfinite(median_income)) >= 2 AND stddev_samp(CASE WHEN isfinite(total_bedrooms) AND isfinite(median_income) THEN total_bedrooms END) > 0 AND stddev_samp(CASE WHEN isfinite(total_bedrooms) AND isfinite(median_income) THEN median_income END) > 0 THEN greatest(-1.0, least(1.0, covar_samp(CASE WHEN isfinite(total_bedrooms) AND isfinite(median_income) THEN total_bedrooms END, CASE WHEN isfinite(total_bedrooms) AND isfinite(median_income) THEN median_income END) / (stddev_samp(CASE WHEN isfinite(total_bedrooms) AND isfinite(median_income) THEN total_bedrooms END) * stddev_samp(CASE WHEN isfinite(total_bedrooms) AND isfinite(median_income) THEN median_income END)))) END AS corr, CAST(count_if(isfinite(total_bedrooms) AND isfinite(median_income)) AS BIGINT) AS n_pairs FROM districts
UNION ALL
SELECT 'total_bedrooms' AS col_a, 'median_house_value' AS col_b, CASE WHEN count_if(isfinite(total_bedrooms) AND isfinite(median_house_value)) >= 2 AND stddev_samp(CASE WHEN isfinite(total_bedrooms) AND isfinite(median_house_value) THEN total_bedrooms END) > 0 AND stddev_samp(CASE WHEN isfinite(total_bedrooms) AND isfinite(median_house_value) THEN median_house_value END) > 0 THEN greatest(-1.0, least(1.0, covar_samp(CASE WHEN isfinite(total_bedrooms) AND isfinite(median_house_value) THEN total_bedrooms END, CASE WHEN isfinite(total_bedrooms) AND isfinite(median_house_value) THEN median_house_value END) / (stddev_samp(CASE WHEN isfinite(total_bedrooms) AND isfinite(median_house_value) THEN total_bedrooms END) * stddev_samp(CASE WHEN isfinite(total_bedrooms) AND isfinite(median_house_value) THEN median_house_value END)))) END AS corr, CAST(count_if(isfinite(total_bedrooms) AND isfinite(median_house_value)) AS BIGINT) AS n_pairs FROM districts
UNION ALL
SELECT 'population' AS col_a, 'longitude' AS col_b, CASE WHEN count_if(isfinite(population) AND isfinite(longitude)) >= 2 AND stddev_samp(CASE WHEN isfinite(population) AND isfinite(longitude) THEN population END) > 0 AND stddev_samp(CASE WHEN isfinite(population) AND isfinite(longitude) THEN longitude END) > 0 THEN greatest(-1.0, least(1.0, covar_samp(CASE WHEN isfinite(population) AND isfinite(longitude) THEN population END, CASE WHEN isfinite(population) AND isfinite(longitude) THEN longitude END) / (stddev_samp(CASE WHEN isfinite(population) AND isfinite(longitude) THEN population END) * stddev_samp(CASE WHEN isfinite(population) AND isfinite(longitude) THEN longitude END)))) END AS corr, CAST(count_if(isfinite(population) AND isfinite(longitude)) AS BIGINT) AS n_pairs FROM districts
UNION ALL
SELECT 'population' AS col_a, 'latitude' AS col_b, CASE WHEN count_if(isfinite(population) AND isfinite(latitude)) >= 2 AND stddev_samp(CASE WHEN isfinite(population) AND isfinite(latitude) THEN population END) > 0 AND stddev_samp(CASE WHEN isfinite(population) AND isfinite(latitude) THEN latitude END) > 0 THEN greatest(-1.0, least(1.0, covar_samp(CASE WHEN isfinite(population) AND isfinite(latitude) THEN population END, CASE WHEN isfinite(population) AND isfinite(latitude) THEN latitude END) / (stddev_samp(CASE WHEN isfinite(population) AND isfinite(latitude) THEN population END) * stddev_samp(CASE WHEN isfinite(population) AND isfinite(latitude) THEN latitude END)))) END AS corr, CAST(count_if(isfinite(population) AND isfinite(latitude)) AS BIGINT) AS n_pairs FROM districts
UNION ALL
SELECT 'population' AS col_a, 'housing_median_age' AS col_b, CASE WHEN count_if(isfinite(population) AND isfinite(housing_median_age)) >= 2 AND stddev_samp(CASE WHEN isfinite(population) AND isfinite(housing_median_age) THEN population END) > 0 AND stddev_samp(CASE WHEN isfinite(population) AND isfinite(housing_median_age) THEN housing_median_age END) > 0 THEN greatest(-1.0, least(1.0, covar_samp(CASE WHEN isfinite(population) AND isfinite(housing_median_age) THEN population END, CASE WHEN isfinite(population) AND isfinite(housing_median_age) THEN housing_median_age END) / (stddev_samp(CASE WHEN isfinite(population) AND isfinite(housing_median_age) THEN population END) * stddev_samp(CASE WHEN isfinite(population) AND isfinite(housing_median_age) THEN housing_median_age END)))) END AS corr, CAST(count_if(isfinite(population) AND isfinite(housing_median_age)) AS BIGINT) AS n_pairs FROM districts
UNION ALL
SELECT 'population' AS col_a, 'total_rooms' AS col_b, CASE WHEN count_if(isfinite(population) AND isfinite(total_rooms)) >= 2 AND stddev_samp(CASE WHEN isfinite(population) AND isfinite(total_rooms) THEN population END) > 0 AND stddev_samp(CASE WHEN isfinite(population) AND isfinite(total_rooms) THEN total_rooms END) > 0 THEN greatest(-1.0, least(1.0, covar_samp(CASE WHEN isfinite(population) AND isfinite(total_rooms) THEN population END, CASE WHEN isfinite(population) AND isfinite(total_rooms) THEN total_rooms END) / (stddev_samp(CASE WHEN isfinite(population) AND isfinite(total_rooms) THEN population END) * stddev_samp(CASE WHEN isfinite(population) AND isfinite(total_rooms) THEN total_rooms END)))) END AS corr, CAST(count_if(isfinite(population) AND isfinite(total_rooms)) AS BIGINT) AS n_pairs FROM districts
UNION ALL
SELECT 'population' AS col_a, 'total_bedrooms' AS col_b, CASE WHEN count_if(isfinite(population) AND isfinite(total_bedrooms)) >= 2 AND stddev_samp(CASE WHEN isfinite(population) AND isfinite(total_bedrooms) THEN population END) > 0 AND stddev_samp(CASE WHEN isfinite(population) AND isfinite(total_bedrooms) THEN total_bedrooms END) > 0 THEN greatest(-1.0, least(1.0, covar_samp(CASE WHEN isfinite(population) AND isfinite(total_bedrooms) THEN population END, CASE WHEN isfinite(population) AND isfinite(total_bedrooms) THEN total_bedrooms END) / (stddev_samp(CASE WHEN isfinite(population) AND isfinite(total_bedrooms) THEN population END) * stddev_samp(CASE WHEN isfinite(population) AND isfinite(total_bedrooms) THEN total_bedrooms END)))) END AS corr, CAST(count_if(isfinite(population) AND isfinite(total_bedrooms)) AS BIGINT) AS n_pairs FROM districts
UNION ALL
SELECT 'population' AS col_a, 'population' AS col_b, CASE WHEN count_if(isfinite(population) AND isfinite(population)) >= 2 AND stddev_samp(CASE WHEN isfinite(population) AND isfinite(population) THEN population END) > 0 THEN 1.0 END AS corr, CAST(count_if(isfinite(population) AND isfinite(population)) AS BIGINT) AS n_pairs FROM districts
UNION ALL
SELECT 'population' AS col_a, 'households' AS col_b, CASE WHEN count_if(isfinite(population) AND isfinite(households)) >= 2 AND stddev_samp(CASE WHEN isfinite(population) AND isfinite(households) THEN population END) > 0 AND stddev_samp(CASE WHEN isfinite(population) AND isfinite(households) THEN households END) > 0 THEN greatest(-1.0, least(1.0, covar_samp(CASE WHEN isfinite(population) AND isfinite(households) THEN population END, CASE WHEN isfinite(population) AND isfinite(households) THEN households END) / (stddev_samp(CASE WHEN isfinite(population) AND isfinite(households) THEN population END) * stddev_samp(CASE WHEN isfinite(population) AND isfinite(households) THEN households END)))) END AS corr, CAST(count_if(isfinite(population) AND isfinite(households)) AS BIGINT) AS n_pairs FROM districts
UNION ALL
SELECT 'population' AS col_a, 'median_income' AS col_b, CASE WHEN count_if(isfinite(population) AND isfinite(median_income)) >= 2 AND stddev_samp(CASE WHEN isfinite(population) AND isfinite(median_income) THEN population END) > 0 AND stddev_samp(CASE WHEN isfinite(population) AND isfinite(median_income) THEN median_income END) > 0 THEN greatest(-1.0, least(1.0, covar_samp(CASE WHEN isfinite(population) AND isfinite(median_income) THEN population END, CASE WHEN isfinite(population) AND isfinite(median_income) THEN median_income END) / (stddev_samp(CASE WHEN isfinite(population) AND isfinite(median_income) THEN population END) * stddev_samp(CASE WHEN isfinite(population) AND isfinite(median_income) THEN median_income END)))) END AS corr, CAST(count_if(isfinite(population) AND isfinite(median_income)) AS BIGINT) AS n_pairs FROM districts
UNION ALL
SELECT 'population' AS col_a, 'median_house_value' AS col_b, CASE WHEN count_if(isfinite(population) AND isfinite(median_house_value)) >= 2 AND stddev_samp(CASE WHEN isfinite(population) AND isfinite(median_house_value) THEN population END) > 0 AND stddev_samp(CASE WHEN isfinite(population) AND isfinite(median_house_value) THEN median_house_value END) > 0 THEN greatest(-1.0, least(1.0, covar_samp(CASE WHEN isfinite(population) AND isfinite(median_house_value) THEN population END, CASE WHEN isfinite(population) AND isfinite(median_house_value) THEN median_house_value END) / (stddev_samp(CASE WHEN isfinite(population) AND isfinite(median_house_value) THEN population END) * stddev_samp(CASE WHEN isfinite(population) AND isfinite(median_house_value) THEN median_house_value END)))) END AS corr, CAST(count_if(isfinite(population) AND isfinite(median_house_value)) AS BIGINT) AS n_pairs FROM districts
UNION ALL
SELECT 'households' AS col_a, 'longitude' AS col_b, CASE WHEN count_if(isfinite(households) AND isfinite(longitude)) >= 2 AND stddev_samp(CASE WHEN isfinite(households) AND isfinite(longitude) THEN households END) > 0 AND stddev_samp(CASE WHEN isfinite(households) AND isfinite(longitude) THEN longitude END) > 0 THEN greatest(-1.0, least(1.0, covar_samp(CASE WHEN isfinite(households) AND isfinite(longitude) THEN households END, CASE WHEN isfinite(households) AND isfinite(longitude) THEN longitude END) / (stddev_samp(CASE WHEN isfinite(households) AND isfinite(longitude) THEN households END) * stddev_samp(CASE WHEN isfinite(households) AND isfinite(longitude) THEN longitude END)))) END AS corr, CAST(count_if(isfinite(households) AND isfinite(longitude)) AS BIGINT) AS n_pairs FROM districts
UNION ALL
SELECT 'households' AS col_a, 'latitude' AS col_b, CASE WHEN count_if(isfinite(households) AND isfinite(latitude)) >= 2 AND stddev_samp(CASE WHEN isfinite(households) AND isfinite(latitude) THEN households END) > 0 AND stddev_samp(CASE WHEN isfinite(households) AND isfinite(latitude) THEN latitude END) > 0 THEN greatest(-1.0, least(1.0, covar_samp(CASE WHEN isfinite(households) AND isfinite(latitude) THEN households END, CASE WHEN isfinite(households) AND isfinite(latitude) THEN latitude END) / (stddev_samp(CASE WHEN isfinite(households) AND isfinite(latitude) THEN households END) * stddev_samp(CASE WHEN isfinite(households) AND isfinite(latitude) THEN latitude END)))) END AS corr, CAST(count_if(isfinite(households) AND isfinite(latitude)) AS BIGINT) AS n_pairs FROM districts
UNION ALL
SELECT 'households' AS col_a, 'housing_median_age' AS col_b, CASE WHEN count_if(isfinite(households) AND isfinite(housing_median_age)) >= 2 AND stddev_samp(CASE WHEN isfinite(households) AND isfinite(housing_median_age) THEN households END) > 0 AND stddev_samp(CASE WHEN isfinite(households) AND isfinite(housing_median_age) THEN housing_median_age END) > 0 THEN greatest(-1.0, least(1.0, covar_samp(CASE WHEN isfinite(households) AND isfinite(housing_median_age) THEN households END, CASE WHEN isfinite(households) AND isfinite(housing_median_age) THEN housing_median_age END) / (stddev_samp(CASE WHEN isfinite(households) AND isfinite(housing_median_age) THEN households END) * stddev_samp(CASE WHEN isfinite(households) AND isfinite(housing_median_age) THEN housing_median_age END)))) END AS corr, CAST(count_if(isfinite(households) AND isfinite(housing_median_age)) AS BIGINT) AS n_pairs FROM districts
UNION ALL
SELECT 'households' AS col_a, 'total_rooms' AS col_b, CASE WHEN count_if(isfinite(households) AND isfinite(total_rooms)) >= 2 AND stddev_samp(CASE WHEN isfinite(households) AND isfinite(total_rooms) THEN households END) > 0 AND stddev_samp(CASE WHEN isfinite(households) AND isfinite(total_rooms) THEN total_rooms END) > 0 THEN greatest(-1.0, least(1.0, covar_samp(CASE WHEN isfinite(households) AND isfinite(total_rooms) THEN households END, CASE WHEN isfinite(households) AND isfinite(total_rooms) THEN total_rooms END) / (stddev_samp(CASE WHEN isfinite(households) AND isfinite(total_rooms) THEN households END) * stddev_samp(CASE WHEN isfinite(households) AND isfinite(total_rooms) THEN total_rooms END)))) END AS corr, CAST(count_if(isfinite(households) AND isfinite(total_rooms)) AS BIGINT) AS n_pairs FROM districts
UNION ALL
SELECT 'households' AS col_a, 'total_bedrooms' AS col_b, CASE WHEN count_if(isfinite(households) AND isfinite(total_bedrooms)) >= 2 AND stddev_samp(CASE WHEN isfinite(households) AND isfinite(total_bedrooms) THEN households END) > 0 AND stddev_samp(CASE WHEN isfinite(households) AND isfinite(total_bedrooms) THEN total_bedrooms END) > 0 THEN greatest(-1.0, least(1.0, covar_samp(CASE WHEN isfinite(households) AND isfinite(total_bedrooms) THEN households END, CASE WHEN isfinite(households) AND isfinite(total_bedrooms) THEN total_bedrooms END) / (stddev_samp(CASE WHEN isfinite(households) AND isfinite(total_bedrooms) THEN households END) * stddev_samp(CASE WHEN isfinite(households) AND isfinite(total_bedrooms) THEN total_bedrooms END)))) END AS corr, CAST(count_if(isfinite(households) AND isfinite(total_bedrooms)) AS BIGINT) AS n_pairs FROM districts
UNION ALL
SELECT 'households' AS col_a, 'population' AS col_b, CASE WHEN count_if(isfinite(households) AND isfinite(population)) >= 2 AND stddev_samp(CASE WHEN isfinite(households) AND isfinite(population) THEN households END) > 0 AND stddev_samp(CASE WHEN isfinite(households) AND isfinite(population) THEN population END) > 0 THEN greatest(-1.0, least(1.0, covar_samp(CASE WHEN isfinite(households) AND isfinite(population) THEN households END, CASE WHEN isfinite(households) AND isfinite(population) THEN population END) / (stddev_samp(CASE WHEN isfinite(households) AND isfinite(population) THEN households END) * stddev_samp(CASE WHEN isfinite(households) AND isfinite(population) THEN population END)))) END AS corr, CAST(count_if(isfinite(households) AND isfinite(population)) AS BIGINT) AS n_pairs FROM districts
UNION ALL
SELECT 'households' AS col_a, 'households' AS col_b, CASE WHEN count_if(isfinite(households) AND isfinite(households)) >= 2 AND stddev_samp(CASE WHEN isfinite(households) AND isfinite(households) THEN households END) > 0 THEN 1.0 END AS corr, CAST(count_if(isfinite(households) AND isfinite(households)) AS BIGINT) AS n_pairs FROM districts
UNION ALL
SELECT 'households' AS col_a, 'median_income' AS col_b, CASE WHEN count_if(isfinite(households) AND isfinite(median_income)) >= 2 AND stddev_samp(CASE WHEN isfinite(households) AND isfinite(median_income) THEN households END) > 0 AND stddev_samp(CASE WHEN isfinite(households) AND isfinite(median_income) THEN median_income END) > 0 THEN greatest(-1.0, least(1.0, covar_samp(CASE WHEN isfinite(households) AND isfinite(median_income) THEN households END, CASE WHEN isfinite(households) AND isfinite(median_income) THEN median_income END) / (stddev_samp(CASE WHEN isfinite(households) AND isfinite(median_income) THEN households END) * stddev_samp(CASE WHEN isfinite(households) AND isfinite(median_income) THEN median_income END)))) END AS corr, CAST(count_if(isfinite(households) AND isfinite(median_income)) AS BIGINT) AS n_pairs FROM districts
UNION ALL
SELECT 'households' AS col_a, 'median_house_value' AS col_b, CASE WHEN count_if(isfinite(households) AND isfinite(median_house_value)) >= 2 AND stddev_samp(CASE WHEN isfinite(households) AND isfinite(median_house_value) THEN households END) > 0 AND stddev_samp(CASE WHEN isfinite(households) AND isfinite(median_house_value) THEN median_house_value END) > 0 THEN greatest(-1.0, least(1.0, covar_samp(CASE WHEN isfinite(households) AND isfinite(median_house_value) THEN households END, CASE WHEN isfinite(households) AND isfinite(median_house_value) THEN median_house_value END) / (stddev_samp(CASE WHEN isfinite(households) AND isfinite(median_house_value) THEN households END) * stddev_samp(CASE WHEN isfinite(households) AND isfinite(median_house_value) THEN median_house_value END)))) END AS corr, CAST(count_if(isfinite(households) AND isfinite(median_house_value)) AS BIGINT) AS n_pairs FROM districts
UNION ALL
SELECT 'median_income' AS col_a, 'longitude' AS col_b, CASE WHEN count_if(isfinite(median_income) AND isfinite(longitude)) >= 2 AND stddev_samp(CASE WHEN isfinite(median_income) AND isfinite(longitude) THEN median_income END) > 0 AND stddev_samp(CASE WHEN isfinite(median_income) AND isfinite(longitude) THEN longitude END) > 0 THEN greatest(-1.0, least(1.0, covar_samp(CASE WHEN isfinite(median_income) AND isfinite(longitude) THEN median_income END, CASE WHEN isfinite(median_income) AND isfinite(longitude) THEN longitude END) / (stddev_samp(CASE WHEN isfinite(median_income) AND isfinite(longitude) THEN median_income END) * stddev_samp(CASE WHEN isfinite(median_income) AND isfinite(longitude) THEN longitude END)))) END AS corr, CAST(count_if(isfinite(median_income) AND isfinite(longitude)) AS BIGINT) AS n_pairs FROM districts
UNION ALL
SELECT 'median_income' AS col_a, 'latitude' AS col_b, CASE WHEN count_if(isfinite(median_income) AND isfinite(latitude)) >= 2 AND stddev_samp(CASE WHEN isfinite(median_income) AND isfinite(latitude) THEN median_income END) > 0 AND stddev_samp(CASE WHEN isfinite(median_income) AND isfinite(latitude) THEN latitude END) > 0 THEN greatest(-1.0, least(1.0, covar_samp(CASE WHEN isfinite(median_income) AND isfinite(latitude) THEN median_income END, CASE WHEN isfinite(median_income) AND isfinite(latitude) THEN latitude END) / (stddev_samp(CASE WHEN isfinite(median_income) AND isfinite(latitude) THEN median_income END) * stddev_samp(CASE WHEN isfinite(median_income) AND isfinite(latitude) THEN latitude END)))) END AS corr, CAST(count_if(isfinite(median_income) AND isfinite(latitude)) AS BIGINT) AS n_pairs FROM districts
UNION ALL
SELECT 'median_income' AS col_a, 'housing_median_age' AS col_b, CASE WHEN count_if(isfinite(median_income) AND isfinite(housing_median_age)) >= 2 AND stddev_samp(CASE WHEN isfinite(median_income) AND isfinite(housing_median_age) THEN median_income END) > 0 AND stddev_samp(CASE WHEN isfinite(median_income) AND isfinite(housing_median_age) THEN housing_median_age END) > 0 THEN greatest(-1.0, least(1.0, covar_samp(CASE WHEN isfinite(median_income) AND isfinite(housing_median_age) THEN median_income END, CASE WHEN isfinite(median_income) AND isfinite(housing_median_age) THEN housing_median_age END) / (stddev_samp(CASE WHEN isfinite(median_income) AND isfinite(housing_median_age) THEN median_income END) * stddev_samp(CASE WHEN isfinite(median_income) AND isfinite(housing_median_age) THEN housing_median_age END)))) END AS corr, CAST(count_if(isfinite(median_income) AND isfinite(housing_median_age)) AS BIGINT) AS n_pairs FROM districts
UNION ALL
SELECT 'median_income' AS col_a, 'total_rooms' AS col_b, CASE WHEN count_if(isfinite(median_income) AND isfinite(total_rooms)) >= 2 AND stddev_samp(CASE WHEN isfinite(median_income) AND isfinite(total_rooms) THEN median_income END) > 0 AND stddev_samp(CASE WHEN isfinite(median_income) AND isfinite(total_rooms) THEN total_rooms END) > 0 THEN greatest(-1.0, least(1.0, covar_samp(CASE WHEN isfinite(median_income) AND isfinite(total_rooms) THEN median_income END, CASE WHEN isfinite(median_income) AND isfinite(total_rooms) THEN total_rooms END) / (stddev_samp(CASE WHEN isfinite(median_income) AND isfinite(total_rooms) THEN median_income END) * stddev_samp(CASE WHEN isfinite(median_income) AND isfinite(total_rooms) THEN total_rooms END)))) END AS corr, CAST(count_if(isfinite(median_income) AND isfinite(total_rooms)) AS BIGINT) AS n_pairs FROM districts
UNION ALL
SELECT 'median_income' AS col_a, 'total_bedrooms' AS col_b, CASE WHEN count_if(isfinite(median_income) AND isfinite(total_bedrooms)) >= 2 AND stddev_samp(CASE WHEN isfinite(median_income) AND isfinite(total_bedrooms) THEN median_income END) > 0 AND stddev_samp(CASE WHEN isfinite(median_income) AND isfinite(total_bedrooms) THEN total_bedrooms END) > 0 THEN greatest(-1.0, least(1.0, covar_samp(CASE WHEN isfinite(median_income) AND isfinite(total_bedrooms) THEN median_income END, CASE WHEN isfinite(median_income) AND isfinite(total_bedrooms) THEN total_bedrooms END) / (stddev_samp(CASE WHEN isfinite(median_income) AND isfinite(total_bedrooms) THEN median_income END) * stddev_samp(CASE WHEN isfinite(median_income) AND isfinite(total_bedrooms) THEN total_bedrooms END)))) END AS corr, CAST(count_if(isfinite(median_income) AND isfinite(total_bedrooms)) AS BIGINT) AS n_pairs FROM districts
UNION ALL
SELECT 'median_income' AS col_a, 'population' AS col_b, CASE WHEN count_if(isfinite(median_income) AND isfinite(population)) >= 2 AND stddev_samp(CASE WHEN isfinite(median_income) AND isfinite(population) THEN median_income END) > 0 AND stddev_samp(CASE WHEN isfinite(median_income) AND isfinite(population) THEN population END) > 0 THEN greatest(-1.0, least(1.0, covar_samp(CASE WHEN isfinite(median_income) AND isfinite(population) THEN median_income END, CASE WHEN isfinite(median_income) AND isfinite(population) THEN population END) / (stddev_samp(CASE WHEN isfinite(median_income) AND isfinite(population) THEN median_income END) * stddev_samp(CASE WHEN isfinite(median_income) AND isfinite(population) THEN population END)))) END AS corr, CAST(count_if(isfinite(median_income) AND isfinite(population)) AS BIGINT) AS n_pairs FROM districts
UNION ALL
SELECT 'median_income' AS col_a, 'households' AS col_b, CASE WHEN count_if(isfinite(median_income) AND isfinite(households)) >= 2 AND stddev_samp(CASE WHEN isfinite(median_income) AND isfinite(households) THEN median_income END) > 0 AND stddev_samp(CASE WHEN isfinite(median_income) AND isfinite(households) THEN households END) > 0 THEN greatest(-1.0, least(1.0, covar_samp(CASE WHEN isfinite(median_income) AND isfinite(households) THEN median_income END, CASE WHEN isfinite(median_income) AND isfinite(households) THEN households END) / (stddev_samp(CASE WHEN isfinite(median_income) AND isfinite(households) THEN median_income END) * stddev_samp(CASE WHEN isfinite(median_income) AND isfinite(households) THEN households END)))) END AS corr, CAST(count_if(isfinite(median_income) AND isfinite(households)) AS BIGINT) AS n_pairs FROM districts
UNION ALL
SELECT 'median_income' AS col_a, 'median_income' AS col_b, CASE WHEN count_if(isfinite(median_income) AND isfinite(median_income)) >= 2 AND stddev_samp(CASE WHEN isfinite(median_income) AND isfinite(median_income) THEN median_income END) > 0 THEN 1.0 END AS corr, CAST(count_if(isfinite(median_income) AND isfinite(median_income)) AS BIGINT) AS n_pairs FROM districts
UNION ALL
SELECT 'median_income' AS col_a, 'median_house_value' AS col_b, CASE WHEN count_if(isfinite(median_income) AND isfinite(median_house_value)) >= 2 AND stddev_samp(CASE WHEN isfinite(median_income) AND isfinite(median_house_value) THEN median_income END) > 0 AND stddev_samp(CASE WHEN isfinite(median_income) AND isfinite(median_house_value) THEN median_house_value END) > 0 THEN greatest(-1.0, least(1.0, covar_samp(CASE WHEN isfinite(median_income) AND isfinite(median_house_value) THEN median_income END, CASE WHEN isfinite(median_income) AND isfinite(median_house_value) THEN median_house_value END) / (stddev_samp(CASE WHEN isfinite(median_income) AND isfinite(median_house_value) THEN median_income END) * stddev_samp(CASE WHEN isfinite(median_income) AND isfinite(median_house_value) THEN median_house_value END)))) END AS corr, CAST(count_if(isfinite(median_income) AND isfinite(median_house_value)) AS BIGINT) AS n_pairs FROM districts
UNION ALL
SELECT 'median_house_value' AS col_a, 'longitude' AS col_b, CASE WHEN count_if(isfinite(median_house_value) AND isfinite(longitude)) >= 2 AND stddev_samp(CASE WHEN isfinite(median_house_value) AND isfinite(longitude) THEN median_house_value END) > 0 AND stddev_samp(CASE WHEN isfinite(median_house_value) AND isfinite(longitude) THEN longitude END) > 0 THEN greatest(-1.0, least(1.0, covar_samp(CASE WHEN isfinite(median_house_value) AND isfinite(longitude) THEN median_house_value END, CASE WHEN isfinite(median_house_value) AND isfinite(longitude) THEN longitude END) / (stddev_samp(CASE WHEN isfinite(median_house_value) AND isfinite(longitude) THEN median_house_value END) * stddev_samp(CASE WHEN isfinite(median_house_value) AND isfinite(longitude) THEN longitude END)))) END AS corr, CAST(count_if(isfinite(median_house_value) AND isfinite(longitude)) AS BIGINT) AS n_pairs FROM districts
UNION ALL
SELECT 'median_house_value' AS col_a, 'latitude' AS col_b, CASE WHEN count_if(isfinite(median_house_value) AND isfinite(latitude)) >= 2 AND stddev_samp(CASE WHEN isfinite(median_house_value) AND isfinite(latitude) THEN median_house_value END) > 0 AND stddev_samp(CASE WHEN isfinite(median_house_value) AND isfinite(latitude) THEN latitude END) > 0 THEN greatest(-1.0, least(1.0, covar_samp(CASE WHEN isfinite(median_house_value) AND isfinite(latitude) THEN median_house_value END, CASE WHEN isfinite(median_house_value) AND isfinite(latitude) THEN latitude END) / (stddev_samp(CASE WHEN isfinite(median_house_value) AND isfinite(latitude) THEN median_house_value END) * stddev_samp(CASE WHEN isfinite(median_house_value) AND isfinite(latitude) THEN latitude END)))) END AS corr, CAST(count_if(isfinite(median_house_value) AND isfinite(latitude)) AS BIGINT) AS n_pairs FROM districts
UNION ALL
SELECT 'median_house_value' AS col_a, 'housing_median_age' AS col_b, CASE WHEN count_if(isfinite(median_house_value) AND isfinite(housing_median_age)) >= 2 AND stddev_samp(CASE WHEN isfinite(median_house_value) AND isfinite(housing_median_age) THEN median_house_value END) > 0 AND stddev_samp(CASE WHEN isfinite(median_house_value) AND isfinite(housing_median_age) THEN housing_median_age END) > 0 THEN greatest(-1.0, least(1.0, covar_samp(CASE WHEN isfinite(median_house_value) AND isfinite(housing_median_age) THEN median_house_value END, CASE WHEN isfinite(median_house_value) AND isfinite(housing_median_age) THEN housing_median_age END) / (stddev_samp(CASE WHEN isfinite(median_house_value) AND isfinite(housing_median_age) THEN median_house_value END) * stddev_samp(CASE WHEN isfinite(median_house_value) AND isfinite(housing_median_age) THEN housing_median_age END)))) END AS corr, CAST(count_if(isfinite(median_house_value) AND isfinite(housing_median_age)) AS BIGINT) AS n_pairs FROM districts
UNION ALL
SELECT 'median_house_value' AS col_a, 'total_rooms' AS col_b, CASE WHEN count_if(isfinite(median_house_value) AND isfinite(total_rooms)) >= 2 AND stddev_samp(CASE WHEN isfinite(median_house_value) AND isfinite(total_rooms) THEN median_house_value END) > 0 AND stddev_samp(CASE WHEN isfinite(median_house_value) AND isfinite(total_rooms) THEN total_rooms END) > 0 THEN greatest(-1.0, least(1.0, covar_samp(CASE WHEN isfinite(median_house_value) AND isfinite(total_rooms) THEN median_house_value END, CASE WHEN isfinite(median_house_value) AND isfinite(total_rooms) THEN total_rooms END) / (stddev_samp(CASE WHEN isfinite(median_house_value) AND isfinite(total_rooms) THEN median_house_value END) * stddev_samp(CASE WHEN isfinite(median_house_value) AND isfinite(total_rooms) THEN total_rooms END)))) END AS corr, CAST(count_if(isfinite(median_house_value) AND isfinite(total_rooms)) AS BIGINT) AS n_pairs FROM districts
UNION ALL
SELECT 'median_house_value' AS col_a, 'total_bedrooms' AS col_b, CASE WHEN count_if(isfinite(median_house_value) AND isfinite(total_bedrooms)) >= 2 AND stddev_samp(CASE WHEN isfinite(median_house_value) AND isfinite(total_bedrooms) THEN median_house_value END) > 0 AND stddev_samp(CASE WHEN isfinite(median_house_value) AND isfinite(total_bedrooms) THEN total_bedrooms END) > 0 THEN greatest(-1.0, least(1.0, covar_samp(CASE WHEN isfinite(median_house_value) AND isfinite(total_bedrooms) THEN median_house_value END, CASE WHEN isfinite(median_house_value) AND isfinite(total_bedrooms) THEN total_bedrooms END) / (stddev_samp(CASE WHEN isfinite(median_house_value) AND isfinite(total_bedrooms) THEN median_house_value END) * stddev_samp(CASE WHEN isfinite(median_house_value) AND isfinite(total_bedrooms) THEN total_bedrooms END)))) END AS corr, CAST(count_if(isfinite(median_house_value) AND isfinite(total_bedrooms)) AS BIGINT) AS n_pairs FROM districts
UNION ALL
SELECT 'median_house_value' AS col_a, 'population' AS col_b, CASE WHEN count_if(isfinite(median_house_value) AND isfinite(population)) >= 2 AND stddev_samp(CASE WHEN isfinite(median_house_value) AND isfinite(population) THEN median_house_value END) > 0 AND stddev_samp(CASE WHEN isfinite(median_house_value) AND isfinite(population) THEN population END) > 0 THEN greatest(-1.0, least(1.0, covar_samp(CASE WHEN isfinite(median_house_value) AND isfinite(population) THEN median_house_value END, CASE WHEN isfinite(median_house_value) AND isfinite(population) THEN population END) / (stddev_samp(CASE WHEN isfinite(median_house_value) AND isfinite(population) THEN median_house_value END) * stddev_samp(CASE WHEN isfinite(median_house_value) AND isfinite(population) THEN population END)))) END AS corr, CAST(count_if(isfinite(median_house_value) AND isfinite(population)) AS BIGINT) AS n_pairs FROM districts
UNION ALL
SELECT 'median_house_value' AS col_a, 'households' AS col_b, CASE WHEN count_if(isfinite(median_house_value) AND isfinite(households)) >= 2 AND stddev_samp(CASE WHEN isfinite(median_house_value) AND isfinite(households) THEN median_house_value END) > 0 AND stddev_samp(CASE WHEN isfinite(median_house_value) AND isfinite(households) THEN households END) > 0 THEN greatest(-1.0, least(1.0, covar_samp(CASE WHEN isfinite(median_house_value) AND isfinite(households) THEN median_house_value END, CASE WHEN isfinite(median_house_value) AND isfinite(households) THEN households END) / (stddev_samp(CASE WHEN isfinite(median_house_value) AND isfinite(households) THEN median_house_value END) * stddev_samp(CASE WHEN isfinite(median_house_value) AND isfinite(households) THEN households END)))) END AS corr, CAST(count_if(isfinite(median_house_value) AND isfinite(households)) AS BIGINT) AS n_pairs FROM districts
UNION ALL
SELECT 'median_house_value' AS col_a, 'median_income' AS col_b, CASE WHEN count_if(isfinite(median_house_value) AND isfinite(median_income)) >= 2 AND stddev_samp(CASE WHEN isfinite(median_house_value) AND isfinite(median_income) THEN median_house_value END) > 0 AND stddev_samp(CASE WHEN isfinite(median_house_value) AND isfinite(median_income) THEN median_income END) > 0 THEN greatest(-1.0, least(1.0, covar_samp(CASE WHEN isfinite(median_house_value) AND isfinite(median_income) THEN median_house_value END, CASE WHEN isfinite(median_house_value) AND isfinite(median_income) THEN median_income END) / (stddev_samp(CASE WHEN isfinite(median_house_value) AND isfinite(median_income) THEN median_house_value END) * stddev_samp(CASE WHEN isfinite(median_house_value) AND isfinite(median_income) THEN median_income END)))) END AS corr, CAST(count_if(isfinite(median_house_value) AND isfinite(median_income)) AS BIGINT) AS n_pairs FROM districts
UNION ALL
SELECT 'median_house_value' AS col_a, 'median_house_value' AS col_b, CASE WHEN count_if(isfinite(median_house_value) AND isfinite(median_house_value)) >= 2 AND stddev_samp(CASE WHEN isfinite(median_house_value) AND isfinite(median_house_value) THEN median_house_value END) > 0 THEN 1.0 END AS corr, CAST(count_if(isfinite(median_house_value) AND isfinite(median_house_value)) AS BIGINT) AS n_pairs FROM districts
