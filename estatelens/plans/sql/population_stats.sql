WITH clean AS ({clean_districts})
SELECT min(population) AS pop_min, max(population) AS pop_max,
       avg(population) AS pop_mean, quantile_cont(population, 0.5) AS pop_median
FROM clean
