-- Every daily row; -999 and NaN in coordinates and measures become NULL.
SELECT zone, city, date,
  CASE WHEN latitude = -999 OR isnan(latitude) THEN NULL ELSE latitude END AS latitude,
  CASE WHEN longitude = -999 OR isnan(longitude) THEN NULL ELSE longitude END AS longitude,
  CASE WHEN temperature = -999 OR isnan(temperature) THEN NULL ELSE temperature END AS temperature,
  CASE WHEN temperature_max = -999 OR isnan(temperature_max) THEN NULL ELSE temperature_max END AS temperature_max,
  CASE WHEN temperature_min = -999 OR isnan(temperature_min) THEN NULL ELSE temperature_min END AS temperature_min,
  CASE WHEN precipitation = -999 OR isnan(precipitation) THEN NULL ELSE precipitation END AS precipitation,
  CASE WHEN relative_humidity = -999 OR isnan(relative_humidity) THEN NULL ELSE relative_humidity END AS relative_humidity,
  CASE WHEN wind_speed = -999 OR isnan(wind_speed) THEN NULL ELSE wind_speed END AS wind_speed,
  CASE WHEN solar_radiation = -999 OR isnan(solar_radiation) THEN NULL ELSE solar_radiation END AS solar_radiation,
  seq, ingested_at
FROM weather_daily
