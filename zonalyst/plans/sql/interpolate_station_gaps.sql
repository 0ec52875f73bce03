-- Interpolated measures of every daily row, identified by seq.
SELECT seq, zone, city, date, temperature, temperature_max, temperature_min, precipitation,
  relative_humidity, wind_speed, solar_radiation
FROM {{interpolated_daily_rows}}
