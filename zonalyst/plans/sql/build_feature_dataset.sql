-- Yearly training rows per zone and crop: climate from cleaned days (zone lower-cased), zone crop
-- yields (not the national rows), annual CO2 and the food indicators, inner-joined on zone and year.
WITH clim AS (
  SELECT lower(zone) AS zone, year::INTEGER AS year, temperature_mean, temperature_std, temperature_max,
    temperature_min, precipitation_sum, precipitation_mean
  FROM {{annual_from_daily}}
),
crops AS (SELECT * FROM {{ingest_crop_yields}} WHERE zone <> 'national'),
co2 AS (SELECT year, co2_ppm FROM {{annual_co2}}),
ind AS (SELECT * FROM {{ingest_food_indicators}})
SELECT c.zone, c.year, k.crop, c.temperature_mean, c.temperature_std, c.temperature_max, c.temperature_min,
  c.precipitation_sum, c.precipitation_mean, k.yield_kg_per_ha, o.co2_ppm, i.food_price_index,
  i.food_production_index, i.undernourishment_pct, i.cereal_yield_kg
FROM clim c
JOIN crops k ON c.zone = k.zone AND c.year = k.year
JOIN co2 o ON o.year = c.year
JOIN ind i ON i.year = c.year
