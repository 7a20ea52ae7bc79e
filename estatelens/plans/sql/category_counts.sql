WITH clean AS ({clean_districts}),
c AS (SELECT ocean_proximity, CAST(count(*) AS BIGINT) AS n_rows FROM clean GROUP BY ocean_proximity)
SELECT ocean_proximity, n_rows,
       CAST(row_number() OVER (ORDER BY n_rows DESC, ocean_proximity COLLATE "C") AS INTEGER) AS rank
FROM c
