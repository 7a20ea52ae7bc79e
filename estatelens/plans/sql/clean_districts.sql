SELECT district_id, longitude, latitude, housing_median_age, total_rooms, total_bedrooms,
       population, households, median_income, median_house_value, ocean_proximity,
       rph AS rooms_per_household, bpr AS bedrooms_per_room, pph AS population_per_household,
       lmi AS log_median_income
FROM (
  SELECT *,
         CASE WHEN households <> 0 THEN total_rooms / households END AS rph,
         CASE WHEN total_rooms <> 0 THEN total_bedrooms / total_rooms END AS bpr,
         CASE WHEN households <> 0 THEN population / households END AS pph,
         CASE WHEN median_income > -1 THEN ln(1 + median_income) END AS lmi
  FROM districts
) d
WHERE ocean_proximity IS NOT NULL
  AND isfinite(longitude) AND isfinite(latitude) AND isfinite(housing_median_age)
  AND isfinite(total_rooms) AND isfinite(total_bedrooms) AND isfinite(population)
  AND isfinite(households) AND isfinite(median_income) AND isfinite(median_house_value)
  AND isfinite(rph) AND isfinite(bpr) AND isfinite(pph) AND isfinite(lmi)
