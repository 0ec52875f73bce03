-- Per zone and index: decadal least-squares trend and mean of the zone's yearly station averages.
WITH yearly AS (
  SELECT zone, year, avg(tx90p) AS tx90p, avg(r95p) AS r95p, avg(cdd::DOUBLE) AS cdd
  FROM {{extreme_indices}} GROUP BY zone, year
),
long AS (
  SELECT zone, year, 'tx90p' AS index, tx90p AS value FROM yearly
  UNION ALL SELECT zone, year, 'r95p', r95p FROM yearly
  UNION ALL SELECT zone, year, 'cdd', cdd FROM yearly
)
SELECT zone, index, 10 * regr_slope(value, year::DOUBLE) AS trend_per_decade, avg(value) AS mean_value
FROM long GROUP BY zone, index
