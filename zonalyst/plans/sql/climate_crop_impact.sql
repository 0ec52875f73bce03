-- Correlation and slope of crop yield on each yearly factor, over the years in which the factor is known.
WITH clim AS (SELECT * REPLACE (lower(zone) AS zone) FROM {{annual_from_daily}}),
years AS (
  SELECT k.zone, k.crop, k.yield_kg_per_ha AS y, c.* EXCLUDE (zone, year), o.co2_ppm, i.* EXCLUDE (year)
  FROM clim c
  JOIN {{ingest_crop_yields}} k ON c.zone = k.zone AND c.year = k.year AND k.zone <> 'national'
  LEFT JOIN {{annual_co2}} o ON o.year = c.year
  LEFT JOIN {{ingest_food_indicators}} i ON i.year = c.year
),
long AS (
  SELECT zone, crop, y, unnest([
    {'factor': 'temperature_mean', 'x': temperature_mean}, {'factor': 'temperature_std', 'x': temperature_std},
    {'factor': 'temperature_max', 'x': temperature_max}, {'factor': 'temperature_min', 'x': temperature_min},
    {'factor': 'precipitation_sum', 'x': precipitation_sum}, {'factor': 'precipitation_mean', 'x': precipitation_mean},
    {'factor': 'co2_ppm', 'x': co2_ppm}, {'factor': 'food_price_index', 'x': food_price_index},
    {'factor': 'food_production_index', 'x': food_production_index},
    {'factor': 'undernourishment_pct', 'x': undernourishment_pct}, {'factor': 'cereal_yield_kg', 'x': cereal_yield_kg}
  ], recursive := true)
  FROM years
),
sums AS (
  SELECT zone, crop, factor, count(x) AS observations,
    count(DISTINCT x) > 1 AS x_varies, count(DISTINCT CASE WHEN x IS NOT NULL THEN y END) > 1 AS y_varies,
    covar_pop(y, x) AS c, var_pop(x) AS vx, var_pop(CASE WHEN x IS NOT NULL THEN y END) AS vy
  FROM long GROUP BY zone, crop, factor
)
SELECT zone, crop, factor, observations,
  CASE WHEN x_varies AND y_varies THEN c / sqrt(vx * vy) END AS correlation,
  CASE WHEN x_varies THEN c / vx END AS yield_change
FROM sums
