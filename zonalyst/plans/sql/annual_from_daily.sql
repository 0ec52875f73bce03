-- Per zone and year straight from cleaned days, stations pooled.
SELECT zone, year(date)::INTEGER AS year, avg(temperature) AS temperature_mean, stddev_samp(temperature) AS temperature_std,
  max(temperature_max) AS temperature_max, min(temperature_min) AS temperature_min,
  sum(precipitation) AS precipitation_sum, avg(precipitation) AS precipitation_mean
FROM {{clean_daily_weather}}
GROUP BY zone, year(date)
