SELECT CAST(floor(longitude / 0.5) AS BIGINT) AS cell_lon, CAST(floor(latitude / 0.5) AS BIGINT) AS cell_lat,
       CAST(floor(longitude / 0.5) AS BIGINT) * 0.5 AS lon_lower, CAST(floor(latitude / 0.5) AS BIGINT) * 0.5 AS lat_lower,
       CAST(count(*) AS BIGINT) AS n_rows
FROM districts
WHERE isfinite(longitude) AND isfinite(latitude)
GROUP BY 1, 2
