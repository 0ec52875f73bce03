-- One status row per source: present, rows, distinct zones, date range and value range.
SELECT 'daily' AS source, count(*) > 0 AS present, count(*) AS rows, count(DISTINCT zone) AS zones,
  min(date) AS first_date, max(date) AS last_date, min(temperature) AS min_value, max(temperature) AS max_value
FROM {{nullify_sentinels}}
UNION ALL
SELECT 'payloads', count(*) > 0, count(*), count(DISTINCT zone), min(date), max(date), min(temperature), max(temperature)
FROM {{ingest_weather_payloads}}
UNION ALL
SELECT 'co2', count(*) > 0, count(*), 0, min(date), max(date), min(co2), max(co2)
FROM {{ingest_co2_valid}}
UNION ALL
SELECT 'indicators', count(*) > 0, count(*), 0, make_date(min(year), 1, 1), make_date(max(year), 1, 1),
  NULL::DOUBLE, NULL::DOUBLE
FROM {{ingest_food_indicators}}
UNION ALL
SELECT 'crops', count(*) > 0, count(*), count(DISTINCT zone), make_date(min(year), 1, 1), make_date(max(year), 1, 1),
  min(yield_kg_per_ha), max(yield_kg_per_ha)
FROM {{ingest_crop_yields}}
