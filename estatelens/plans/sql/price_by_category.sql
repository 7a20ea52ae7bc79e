WITH clean AS ({clean_districts})
SELECT ocean_proximity, avg(median_house_value) AS mean_price, CAST(count(*) AS BIGINT) AS n_rows
FROM clean GROUP BY ocean_proximity
