WITH clean AS ({clean_districts})
SELECT ocean_proximity, CAST(count(*) AS BIGINT) AS n_rows,
       min(latitude) AS lat_min, max(latitude) AS lat_max, avg(latitude) AS lat_mean,
       min(longitude) AS lon_min, max(longitude) AS lon_max, avg(longitude) AS lon_mean,
       avg(median_house_value) AS mean_price
FROM clean
GROUP BY ocean_proximity
