WITH clean AS ({clean_districts}),
bands(band_order, band, lo, hi) AS (
  VALUES (1, 'under_200k', NULL, 200000.0), (2, '200k_400k', 200000.0, 400000.0),
         (3, '400k_600k', 400000.0, 600000.0), (4, 'over_600k', 600000.0, NULL)
)
SELECT b.band_order, b.band,
       CAST((SELECT count(*) FROM clean c
             WHERE (b.lo IS NULL OR c.median_house_value >= b.lo)
               AND (b.hi IS NULL OR c.median_house_value < b.hi)) AS BIGINT) AS n_rows
FROM bands b
