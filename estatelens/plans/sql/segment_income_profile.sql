WITH clean AS ({clean_districts}),
t AS (SELECT quantile_cont(median_house_value, 0.25) AS lo, quantile_cont(median_house_value, 0.9) AS hi FROM clean),
seg AS (
  SELECT CASE WHEN c.median_house_value < t.lo THEN 'affordable'
              WHEN c.median_house_value > t.hi THEN 'premium' END AS segment, c.*
  FROM clean c, t
)
SELECT segment, ocean_proximity, CAST(count(*) AS BIGINT) AS n_rows,
       avg(median_house_value) AS mean_price, avg(median_income) AS mean_income
FROM seg WHERE segment IS NOT NULL
GROUP BY segment, ocean_proximity
