WITH clean AS ({clean_districts}),
zones(zone, cat) AS (
  VALUES ('coastal', 'NEAR OCEAN'), ('coastal', 'NEAR BAY'), ('inland', 'INLAND'), ('near_ocean_hour', '<1H OCEAN')
)
SELECT z.zone, coalesce(avg(c.median_house_value), 0.0) AS mean_price, CAST(count(c.district_id) AS BIGINT) AS n_rows
FROM (SELECT DISTINCT zone FROM zones) z
LEFT JOIN zones m ON m.zone = z.zone
LEFT JOIN clean c ON c.ocean_proximity = m.cat
GROUP BY z.zone
