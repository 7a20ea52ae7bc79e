WITH vals AS (
SELECT 'longitude' AS column_name, CASE WHEN isfinite(longitude) THEN longitude END AS v FROM districts
UNION ALL
SELECT 'latitude' AS column_name, CASE WHEN isfinite(latitude) THEN latitude END AS v FROM districts
UNION ALL
SELECT 'housing_median_age' AS column_name, CASE WHEN isfinite(housing_median_age) THEN housing_median_age END AS v FROM districts
UNION ALL
SELECT 'total_rooms' AS column_name, CASE WHEN isfinite(total_rooms) THEN total_rooms END AS v FROM districts
UNION ALL
SELECT 'total_bedrooms' AS column_name, CASE WHEN isfinite(total_bedrooms) THEN total_bedrooms END AS v FROM districts
UNION ALL
SELECT 'population' AS column_name, CASE WHEN isfinite(population) THEN population END AS v FROM districts
UNION ALL
SELECT 'households' AS column_name, CASE WHEN isfinite(households) THEN households END AS v FROM districts
UNION ALL
SELECT 'median_income' AS column_name, CASE WHEN isfinite(median_income) THEN median_income END AS v FROM districts
UNION ALL
SELECT 'median_house_value' AS column_name, CASE WHEN isfinite(median_house_value) THEN median_house_value END AS v FROM districts
),
b AS (
  SELECT column_name,
         CASE WHEN min(v) = max(v) THEN min(v) - 0.5 ELSE min(v) END AS lo,
         CASE WHEN min(v) = max(v) THEN max(v) + 0.5 ELSE max(v) END AS hi
  FROM vals WHERE v IS NOT NULL GROUP BY column_name
),
w AS (SELECT column_name, lo, (hi - lo) / 50 AS width FROM b),
edges AS (
  SELECT w.column_name, g.bin, w.lo + (g.bin - 1) * w.width AS lower, w.lo + g.bin * w.width AS upper
  FROM w, (SELECT CAST(range AS INTEGER) AS bin FROM range(1, 51)) g
),
binned AS (
  SELECT v.column_name, e.bin
  FROM vals v JOIN edges e ON e.column_name = v.column_name
  WHERE v.v IS NOT NULL AND v.v >= e.lower AND (v.v < e.upper OR e.bin = 50)
    AND (e.bin = 1 OR v.v >= e.lower)
)
SELECT e.column_name, e.bin, e.lower, e.upper, CAST(count(x.bin) AS BIGINT) AS n_rows
FROM edges e LEFT JOIN binned x ON x.column_name = e.column_name AND x.bin = e.bin
GROUP BY e.column_name, e.bin, e.lower, e.upper
