WITH clean AS ({clean_districts})
SELECT min(housing_median_age) AS age_min, max(housing_median_age) AS age_max,
       avg(housing_median_age) AS age_mean, quantile_cont(housing_median_age, 0.5) AS age_median
FROM clean
