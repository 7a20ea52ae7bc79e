SELECT CAST(floor(longitude / 0.5) AS BIGINT) AS cell_lon, CAST(floor(latitude / 0.5) AS BIGINT) AS cell_lat,
       CAST(count(*) AS BIGINT) AS n_rows,
       coalesce(sum(CASE WHEN isfinite(population) THEN population END), 0.0) AS total_population,
       avg(CASE WHEN isfinite(median_house_value) THEN median_house_value END) AS mean_price
FROM districts
WHERE isfinite(longitude) AND isfinite(latitude)
GROUP BY 1, 2
