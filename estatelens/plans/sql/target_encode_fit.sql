WITH clean AS ({clean_districts}),
p AS (SELECT avg(median_house_value) AS prior FROM clean),
g AS (SELECT ocean_proximity, CAST(count(*) AS BIGINT) AS n_rows, avg(median_house_value) AS category_mean
      FROM clean GROUP BY ocean_proximity),
w AS (SELECT g.*, 1.0 / (1.0 + exp(-(n_rows - 20) / 10.0)) AS weight, p.prior FROM g, p)
SELECT ocean_proximity, n_rows, category_mean, weight,
       weight * category_mean + (1 - weight) * prior AS encoded, prior
FROM w
