WITH clean AS ({clean_districts})
SELECT min(latitude) AS lat_min, max(latitude) AS lat_max, avg(latitude) AS lat_mean,
       min(longitude) AS lon_min, max(longitude) AS lon_max, avg(longitude) AS lon_mean,
       CAST(count(DISTINCT ocean_proximity) AS BIGINT) AS n_categories
FROM clean
