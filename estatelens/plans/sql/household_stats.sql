WITH clean AS ({clean_districts})
SELECT min(households) AS hh_min, max(households) AS hh_max, avg(households) AS hh_mean,
       avg(population_per_household) AS avg_people_per_household
FROM clean
