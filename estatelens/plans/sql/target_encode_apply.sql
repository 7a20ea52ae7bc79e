WITH clean AS ({clean_districts}),
p AS (SELECT avg(median_house_value) AS prior FROM clean),
g AS (SELECT ocean_proximity, CAST(count(*) AS BIGINT) AS n_rows, avg(median_house_value) AS category_mean
      FROM clean GROUP BY ocean_proximity),
enc AS (SELECT g.ocean_proximity,
               (1.0 / (1.0 + exp(-(n_rows - 20) / 10.0))) * category_mean
                 + (1 - 1.0 / (1.0 + exp(-(n_rows - 20) / 10.0))) * p.prior AS encoded
        FROM g, p),
r AS (SELECT DISTINCT request_id, ocean_proximity FROM score_requests)
SELECT r.request_id, r.ocean_proximity, coalesce(e.encoded, (SELECT prior FROM p)) AS encoded,
       e.ocean_proximity IS NOT NULL AS is_seen
FROM r LEFT JOIN enc e ON e.ocean_proximity = r.ocean_proximity
