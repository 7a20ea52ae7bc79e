WITH clean AS ({clean_districts})
SELECT CAST(count(*) AS BIGINT) AS n_properties, coalesce(sum(median_house_value), 0) AS total_value,
       avg(median_house_value) AS mean_price,
       CASE WHEN count(*) >= 2 AND avg(median_house_value) <> 0
            THEN stddev_samp(median_house_value) / avg(median_house_value) END AS diversity
FROM clean
