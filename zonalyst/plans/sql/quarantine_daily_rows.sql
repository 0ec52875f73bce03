-- Raw daily rows that break a check, with the first check broken.
SELECT seq, zone, city, date, rule FROM (
  SELECT seq, zone, city, date,
    CASE
      WHEN coalesce(isnan(temperature), false) OR coalesce(isnan(temperature_max), false)
        OR coalesce(isnan(temperature_min), false) OR coalesce(isnan(precipitation), false)
        OR coalesce(isnan(relative_humidity), false) OR coalesce(isnan(wind_speed), false)
        OR coalesce(isnan(solar_radiation), false) THEN 'nan_value'
      WHEN temperature_max <> -999 AND temperature_min <> -999 AND temperature_max < temperature_min THEN 'temperature_order'
      WHEN precipitation <> -999 AND precipitation < 0 THEN 'negative_rain'
      WHEN (temperature <> -999 AND (temperature < -30 OR temperature > 60))
        OR (temperature_max <> -999 AND (temperature_max < -30 OR temperature_max > 60))
        OR (temperature_min <> -999 AND (temperature_min < -30 OR temperature_min > 60)) THEN 'out_of_range'
    END AS rule
  FROM weather_daily
) WHERE rule IS NOT NULL
