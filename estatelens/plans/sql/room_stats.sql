WITH clean AS ({clean_districts})
SELECT avg(total_rooms) AS avg_total_rooms, avg(total_bedrooms) AS avg_total_bedrooms,
       avg(rooms_per_household) AS avg_rooms_per_household, avg(bedrooms_per_room) AS avg_bedrooms_per_room
FROM clean
