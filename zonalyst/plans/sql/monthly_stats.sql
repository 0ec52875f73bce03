-- Per station and calendar month statistics of the cleaned daily rows.
SELECT zone, city, year, month,
  avg(temperature) AS temperature_mean, max(temperature) AS temperature_max, min(temperature) AS temperature_min,
  stddev_samp(temperature) AS temperature_std,
  avg(temperature_max) AS temperature_max_mean, avg(temperature_min) AS temperature_min_mean,
  sum(precipitation) AS precipitation_sum, avg(precipitation) AS precipitation_mean,
  max(precipitation) AS precipitation_max, stddev_samp(precipitation) AS precipitation_std,
  avg(relative_humidity) AS relative_humidity_mean, avg(wind_speed) AS wind_speed_mean,
  avg(solar_radiation) AS solar_radiation_mean,
  arg_min(latitude, date) AS latitude, arg_min(longitude, date) AS longitude,
  make_date(year, month, 1) AS month_year
FROM {{clean_daily_weather}}
GROUP BY zone, city, year, month
