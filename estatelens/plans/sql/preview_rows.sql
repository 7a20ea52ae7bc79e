SELECT CAST(row_number() OVER (ORDER BY district_id, longitude, latitude, housing_median_age, total_rooms,
                                      total_bedrooms, population, households, median_income,
                                      median_house_value, ocean_proximity) AS INTEGER) AS ordinal,
       district_id, longitude, latitude, housing_median_age, total_rooms, total_bedrooms, population,
       households, median_income, median_house_value, ocean_proximity
FROM districts
ORDER BY ordinal
LIMIT 5
