WITH clean AS ({clean_districts}),
t AS (SELECT quantile_cont(median_house_value, 0.25) AS threshold FROM clean),
seg AS (SELECT c.* FROM clean c, t WHERE c.median_house_value < t.threshold)
SELECT 'total' AS level, CAST(NULL AS VARCHAR) AS ocean_proximity, t.threshold,
       CAST((SELECT count(*) FROM seg) AS BIGINT) AS n_rows,
       (SELECT avg(median_income) FROM seg) AS mean_income,
       (SELECT avg(housing_median_age) FROM seg) AS mean_age
FROM t
UNION ALL
SELECT 'category', s.ocean_proximity, t.threshold, CAST(count(*) AS BIGINT), CAST(NULL AS DOUBLE), CAST(NULL AS DOUBLE)
FROM seg s, t
GROUP BY s.ocean_proximity, t.threshold
