WITH clean AS ({clean_districts}),
e AS (
  SELECT min(median_income) AS e0, quantile_cont(median_income, 0.25) AS e1,
         quantile_cont(median_income, 0.5) AS e2, quantile_cont(median_income, 0.75) AS e3,
         max(median_income) AS e4
  FROM clean
),
bins AS (
  SELECT 1 AS bin_order, 'Low' AS bin, e0 AS lo, e1 AS hi, TRUE AS closed_lo FROM e UNION ALL
  SELECT 2, 'Medium-Low', e1, e2, FALSE FROM e UNION ALL
  SELECT 3, 'Medium-High', e2, e3, FALSE FROM e UNION ALL
  SELECT 4, 'High', e3, e4, FALSE FROM e
),
degenerate AS (SELECT (e0 = e1 OR e1 = e2 OR e2 = e3 OR e3 = e4) AS d FROM e)
SELECT b.bin_order, b.bin, b.hi AS upper_edge,
       CASE WHEN (SELECT d FROM degenerate) THEN 0.0 ELSE coalesce(avg(c.median_house_value), 0.0) END AS mean_price,
       CASE WHEN (SELECT d FROM degenerate) THEN CAST(0 AS BIGINT) ELSE CAST(count(c.district_id) AS BIGINT) END AS n_rows
FROM bins b
LEFT JOIN clean c
  ON (c.median_income > b.lo OR (b.closed_lo AND c.median_income >= b.lo)) AND c.median_income <= b.hi
GROUP BY b.bin_order, b.bin, b.hi
