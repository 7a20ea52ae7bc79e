WITH clean AS ({clean_districts})
SELECT min(median_house_value) AS price_min, max(median_house_value) AS price_max,
       avg(median_house_value) AS price_mean, quantile_cont(median_house_value, 0.5) AS price_median,
       CASE WHEN count(*) >= 2 THEN stddev_samp(median_house_value) END AS price_std,
       coalesce(sum(median_house_value), 0) AS price_sum
FROM clean
