WITH clean AS ({clean_districts})
SELECT min(median_income) AS income_min, max(median_income) AS income_max, avg(median_income) AS income_mean,
       CAST(count_if(median_income > 10) AS BIGINT) AS n_high_income
FROM clean
