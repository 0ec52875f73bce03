-- Every (zone, crop) of the crop yields on the years 1990-2023, null where there is no yield.
WITH y AS (SELECT * FROM {{ingest_crop_yields}}),
grid AS (SELECT zone, crop, unnest(range(1990, 2024))::INTEGER AS year FROM (SELECT DISTINCT zone, crop FROM y))
SELECT g.zone, g.crop, g.year, y.yield_kg_per_ha
FROM grid g LEFT JOIN y ON g.zone = y.zone AND g.crop = y.crop AND g.year = y.year
