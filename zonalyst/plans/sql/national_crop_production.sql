-- National production, area and area-weighted yield per year and crop from the quoted statistics export:
-- means per item, year and element; one missing value of an item follows from the other two.
WITH r AS (
  SELECT regexp_extract_all(line, '"([^"]*)"', 1) AS f FROM crop_export_lines
),
v AS (
  SELECT trunc(TRY_CAST(f[10] AS DOUBLE))::INTEGER AS year, f[8] AS item, f[6] AS element, TRY_CAST(f[12] AS DOUBLE) AS value
  FROM r WHERE len(f) = 15
),
items AS (
  SELECT year, crop, item,
    avg(value) FILTER (element = 'Production') AS p, avg(value) FILTER (element = 'Area harvested') AS a,
    avg(value) FILTER (element = 'Yield') AS y
  FROM v JOIN item_names USING (item)
  WHERE element IN ('Production', 'Area harvested', 'Yield') AND value IS NOT NULL AND year IS NOT NULL
  GROUP BY year, crop, item
),
filled AS (
  SELECT year, crop,
    CASE WHEN p IS NULL THEN a * y / 1000 ELSE p END AS p,
    CASE WHEN a IS NULL AND y <> 0 THEN p * 1000 / y ELSE a END AS a
  FROM items
)
SELECT year, crop, sum(p) FILTER (p IS NOT NULL AND a IS NOT NULL) AS production_t,
  sum(a) FILTER (p IS NOT NULL AND a IS NOT NULL) AS area_ha,
  1000 * sum(p) FILTER (p IS NOT NULL AND a IS NOT NULL) / nullif(sum(a) FILTER (p IS NOT NULL AND a IS NOT NULL), 0) AS yield_kg_per_ha,
  count(*) FILTER (p IS NOT NULL AND a IS NOT NULL) AS items_counted,
  count(*) FILTER (p IS NULL OR a IS NULL) AS items_missing
FROM filled GROUP BY year, crop
