-- National yield per year and crop from the quoted statistics export: Yield records of mapped items,
-- numeric values only, averaged over the items of one crop.
WITH r AS (
  SELECT regexp_extract_all(line, '"([^"]*)"', 1) AS f FROM crop_export_lines
),
y AS (
  SELECT trunc(TRY_CAST(f[10] AS DOUBLE))::INTEGER AS year, f[8] AS item, TRY_CAST(f[12] AS DOUBLE) AS value
  FROM r WHERE len(f) = 15 AND f[6] = 'Yield'
)
SELECT year, crop, avg(value) AS yield_kg_per_ha
FROM y JOIN item_names USING (item)
WHERE value IS NOT NULL AND NOT isnan(value) AND year IS NOT NULL
GROUP BY year, crop
