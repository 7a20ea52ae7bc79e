WITH clean AS ({clean_districts}),
cols(position, column_name, data_type, kind) AS (
  VALUES (1, 'longitude', 'double', 'numeric'), (2, 'latitude', 'double', 'numeric'),
         (3, 'housing_median_age', 'double', 'numeric'), (4, 'total_rooms', 'double', 'numeric'),
         (5, 'total_bedrooms', 'double', 'numeric'), (6, 'population', 'double', 'numeric'),
         (7, 'households', 'double', 'numeric'), (8, 'median_income', 'double', 'numeric'),
         (9, 'median_house_value', 'double', 'numeric'), (10, 'ocean_proximity', 'string', 'text'),
         (11, 'rooms_per_household', 'double', 'numeric'), (12, 'bedrooms_per_room', 'double', 'numeric'),
         (13, 'population_per_household', 'double', 'numeric'), (14, 'log_median_income', 'double', 'numeric')
)
SELECT position, column_name, data_type, kind, CAST((SELECT count(*) FROM clean) AS BIGINT) AS n_rows, 14 AS n_columns
FROM cols
