-- Zone, year, crop and mean yield in kg/ha of the mapped crop records with a numeric value in t/ha or kg/ha.
WITH r AS (
  SELECT regexp_replace(lower(trim(area)), '[ _]+', '_', 'g') AS zone,
    floor(TRY_CAST(year AS DOUBLE))::INTEGER AS year, n.crop,
    TRY_CAST(value AS DOUBLE) * CASE unit WHEN 't/ha' THEN 1000.0 WHEN 'kg/ha' THEN 1.0 END AS y
  FROM {{crop_records}} c JOIN item_names n ON c.item = n.item
)
SELECT zone, year, crop, avg(y) AS yield_kg_per_ha
FROM r WHERE y IS NOT NULL AND NOT isnan(y) AND year IS NOT NULL
GROUP BY zone, year, crop
