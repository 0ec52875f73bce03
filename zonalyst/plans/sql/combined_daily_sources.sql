-- Landed daily rows (sentinels as null, zone lower-cased) and payload rows, all kept, aligned by name.
SELECT 'daily' AS source, lower(zone) AS zone, city, date, latitude, longitude, temperature, temperature_max,
  temperature_min, precipitation, relative_humidity, wind_speed, solar_radiation, seq
FROM {{nullify_sentinels}}
UNION ALL
SELECT 'payload', zone, city, date, latitude, longitude, temperature, temperature_max, temperature_min,
  precipitation, relative_humidity, NULL, NULL, NULL
FROM {{ingest_weather_payloads}}
