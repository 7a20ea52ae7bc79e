SELECT 'longitude' AS column_name, CAST(count(CASE WHEN isfinite(longitude) THEN longitude END) AS BIGINT) AS n, avg(CASE WHEN isfinite(longitude) THEN longitude END) AS mean,
       CASE WHEN count(CASE WHEN isfinite(longitude) THEN longitude END) >= 2 THEN stddev_samp(CASE WHEN isfinite(longitude) THEN longitude END) END AS std, min(CASE WHEN isfinite(longitude) THEN longitude END) AS min,
       quantile_cont(CASE WHEN isfinite(longitude) THEN longitude END, 0.25) AS q25, quantile_cont(CASE WHEN isfinite(longitude) THEN longitude END, 0.5) AS q50, quantile_cont(CASE WHEN isfinite(longitude) THEN longitude END, 0.75) AS q75,
       max(CASE WHEN isfinite(longitude) THEN longitude END) AS max
FROM districts
UNION ALL
SELECT 'latitude' AS column_name, CAST(count(CASE WHEN isfinite(latitude) THEN latitude END) AS BIGINT) AS n, avg(CASE WHEN isfinite(latitude) THEN latitude END) AS mean,
       CASE WHEN count(CASE WHEN isfinite(latitude) THEN latitude END) >= 2 THEN stddev_samp(CASE WHEN isfinite(latitude) THEN latitude END) END AS std, min(CASE WHEN isfinite(latitude) THEN latitude END) AS min,
       quantile_cont(CASE WHEN isfinite(latitude) THEN latitude END, 0.25) AS q25, quantile_cont(CASE WHEN isfinite(latitude) THEN latitude END, 0.5) AS q50, quantile_cont(CASE WHEN isfinite(latitude) THEN latitude END, 0.75) AS q75,
       max(CASE WHEN isfinite(latitude) THEN latitude END) AS max
FROM districts
UNION ALL
SELECT 'housing_median_age' AS column_name, CAST(count(CASE WHEN isfinite(housing_median_age) THEN housing_median_age END) AS BIGINT) AS n, avg(CASE WHEN isfinite(housing_median_age) THEN housing_median_age END) AS mean,
       CASE WHEN count(CASE WHEN isfinite(housing_median_age) THEN housing_median_age END) >= 2 THEN stddev_samp(CASE WHEN isfinite(housing_median_age) THEN housing_median_age END) END AS std, min(CASE WHEN isfinite(housing_median_age) THEN housing_median_age END) AS min,
       quantile_cont(CASE WHEN isfinite(housing_median_age) THEN housing_median_age END, 0.25) AS q25, quantile_cont(CASE WHEN isfinite(housing_median_age) THEN housing_median_age END, 0.5) AS q50, quantile_cont(CASE WHEN isfinite(housing_median_age) THEN housing_median_age END, 0.75) AS q75,
       max(CASE WHEN isfinite(housing_median_age) THEN housing_median_age END) AS max
FROM districts
UNION ALL
SELECT 'total_rooms' AS column_name, CAST(count(CASE WHEN isfinite(total_rooms) THEN total_rooms END) AS BIGINT) AS n, avg(CASE WHEN isfinite(total_rooms) THEN total_rooms END) AS mean,
       CASE WHEN count(CASE WHEN isfinite(total_rooms) THEN total_rooms END) >= 2 THEN stddev_samp(CASE WHEN isfinite(total_rooms) THEN total_rooms END) END AS std, min(CASE WHEN isfinite(total_rooms) THEN total_rooms END) AS min,
       quantile_cont(CASE WHEN isfinite(total_rooms) THEN total_rooms END, 0.25) AS q25, quantile_cont(CASE WHEN isfinite(total_rooms) THEN total_rooms END, 0.5) AS q50, quantile_cont(CASE WHEN isfinite(total_rooms) THEN total_rooms END, 0.75) AS q75,
       max(CASE WHEN isfinite(total_rooms) THEN total_rooms END) AS max
FROM districts
UNION ALL
SELECT 'total_bedrooms' AS column_name, CAST(count(CASE WHEN isfinite(total_bedrooms) THEN total_bedrooms END) AS BIGINT) AS n, avg(CASE WHEN isfinite(total_bedrooms) THEN total_bedrooms END) AS mean,
       CASE WHEN count(CASE WHEN isfinite(total_bedrooms) THEN total_bedrooms END) >= 2 THEN stddev_samp(CASE WHEN isfinite(total_bedrooms) THEN total_bedrooms END) END AS std, min(CASE WHEN isfinite(total_bedrooms) THEN total_bedrooms END) AS min,
       quantile_cont(CASE WHEN isfinite(total_bedrooms) THEN total_bedrooms END, 0.25) AS q25, quantile_cont(CASE WHEN isfinite(total_bedrooms) THEN total_bedrooms END, 0.5) AS q50, quantile_cont(CASE WHEN isfinite(total_bedrooms) THEN total_bedrooms END, 0.75) AS q75,
       max(CASE WHEN isfinite(total_bedrooms) THEN total_bedrooms END) AS max
FROM districts
UNION ALL
SELECT 'population' AS column_name, CAST(count(CASE WHEN isfinite(population) THEN population END) AS BIGINT) AS n, avg(CASE WHEN isfinite(population) THEN population END) AS mean,
       CASE WHEN count(CASE WHEN isfinite(population) THEN population END) >= 2 THEN stddev_samp(CASE WHEN isfinite(population) THEN population END) END AS std, min(CASE WHEN isfinite(population) THEN population END) AS min,
       quantile_cont(CASE WHEN isfinite(population) THEN population END, 0.25) AS q25, quantile_cont(CASE WHEN isfinite(population) THEN population END, 0.5) AS q50, quantile_cont(CASE WHEN isfinite(population) THEN population END, 0.75) AS q75,
       max(CASE WHEN isfinite(population) THEN population END) AS max
FROM districts
UNION ALL
SELECT 'households' AS column_name, CAST(count(CASE WHEN isfinite(households) THEN households END) AS BIGINT) AS n, avg(CASE WHEN isfinite(households) THEN households END) AS mean,
       CASE WHEN count(CASE WHEN isfinite(households) THEN households END) >= 2 THEN stddev_samp(CASE WHEN isfinite(households) THEN households END) END AS std, min(CASE WHEN isfinite(households) THEN households END) AS min,
       quantile_cont(CASE WHEN isfinite(households) THEN households END, 0.25) AS q25, quantile_cont(CASE WHEN isfinite(households) THEN households END, 0.5) AS q50, quantile_cont(CASE WHEN isfinite(households) THEN households END, 0.75) AS q75,
       max(CASE WHEN isfinite(households) THEN households END) AS max
FROM districts
UNION ALL
SELECT 'median_income' AS column_name, CAST(count(CASE WHEN isfinite(median_income) THEN median_income END) AS BIGINT) AS n, avg(CASE WHEN isfinite(median_income) THEN median_income END) AS mean,
       CASE WHEN count(CASE WHEN isfinite(median_income) THEN median_income END) >= 2 THEN stddev_samp(CASE WHEN isfinite(median_income) THEN median_income END) END AS std, min(CASE WHEN isfinite(median_income) THEN median_income END) AS min,
       quantile_cont(CASE WHEN isfinite(median_income) THEN median_income END, 0.25) AS q25, quantile_cont(CASE WHEN isfinite(median_income) THEN median_income END, 0.5) AS q50, quantile_cont(CASE WHEN isfinite(median_income) THEN median_income END, 0.75) AS q75,
       max(CASE WHEN isfinite(median_income) THEN median_income END) AS max
FROM districts
UNION ALL
SELECT 'median_house_value' AS column_name, CAST(count(CASE WHEN isfinite(median_house_value) THEN median_house_value END) AS BIGINT) AS n, avg(CASE WHEN isfinite(median_house_value) THEN median_house_value END) AS mean,
       CASE WHEN count(CASE WHEN isfinite(median_house_value) THEN median_house_value END) >= 2 THEN stddev_samp(CASE WHEN isfinite(median_house_value) THEN median_house_value END) END AS std, min(CASE WHEN isfinite(median_house_value) THEN median_house_value END) AS min,
       quantile_cont(CASE WHEN isfinite(median_house_value) THEN median_house_value END, 0.25) AS q25, quantile_cont(CASE WHEN isfinite(median_house_value) THEN median_house_value END, 0.5) AS q50, quantile_cont(CASE WHEN isfinite(median_house_value) THEN median_house_value END, 0.75) AS q75,
       max(CASE WHEN isfinite(median_house_value) THEN median_house_value END) AS max
FROM districts
