-- Corrected station-days per station and month, with the largest change to temperature and rain.
WITH known AS (
  SELECT DISTINCT zone, city, date, seq,
    CASE WHEN isnan(temperature) OR temperature = -999 THEN NULL ELSE temperature END AS temperature,
    CASE WHEN isnan(temperature_max) OR temperature_max = -999 THEN NULL ELSE temperature_max END AS temperature_max,
    CASE WHEN isnan(temperature_min) OR temperature_min = -999 THEN NULL ELSE temperature_min END AS temperature_min,
    CASE WHEN isnan(precipitation) OR precipitation = -999 THEN NULL ELSE precipitation END AS precipitation,
    CASE WHEN isnan(relative_humidity) OR relative_humidity = -999 THEN NULL ELSE relative_humidity END AS relative_humidity,
    CASE WHEN isnan(wind_speed) OR wind_speed = -999 THEN NULL ELSE wind_speed END AS wind_speed,
    CASE WHEN isnan(solar_radiation) OR solar_radiation = -999 THEN NULL ELSE solar_radiation END AS solar_radiation
  FROM weather_daily
),
numbered AS (SELECT *, row_number() OVER (PARTITION BY zone, city, date ORDER BY seq) AS n FROM known)
SELECT b.zone, b.city, year(b.date)::INTEGER AS year, month(b.date)::INTEGER AS month,
  count(DISTINCT b.date) AS corrected_days,
  max(abs(b.temperature - a.temperature)) AS max_temperature_change,
  max(abs(b.precipitation - a.precipitation)) AS max_precipitation_change
FROM numbered a JOIN numbered b ON a.zone = b.zone AND a.city = b.city AND a.date = b.date AND b.n = a.n + 1
WHERE a.temperature IS DISTINCT FROM b.temperature
  OR a.temperature_max IS DISTINCT FROM b.temperature_max
  OR a.temperature_min IS DISTINCT FROM b.temperature_min
  OR a.precipitation IS DISTINCT FROM b.precipitation
  OR a.relative_humidity IS DISTINCT FROM b.relative_humidity
  OR a.wind_speed IS DISTINCT FROM b.wind_speed
  OR a.solar_radiation IS DISTINCT FROM b.solar_radiation
GROUP BY b.zone, b.city, year(b.date), month(b.date)
