WITH clean AS ({clean_districts}),
q AS (
  SELECT quantile_cont(rooms_per_household, 0.8) AS rph80, quantile_cont(median_income, 0.7) AS inc70,
         quantile_cont(median_house_value, 0.5) AS p50
  FROM clean
)
SELECT CAST(count_if(c.rooms_per_household > q.rph80) AS BIGINT) AS n_spacious,
       CAST(count_if(c.population_per_household > 3) AS BIGINT) AS n_growing,
       CAST(count_if(c.median_income > q.inc70 AND c.median_house_value < q.p50) AS BIGINT) AS n_undervalued
FROM clean c, q
