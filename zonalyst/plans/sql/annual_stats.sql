-- Per station and year statistics of the monthly statistics, with anomalies against the mean of all rows.
WITH a AS (
  SELECT zone, city, year,
    avg(temperature_mean) AS temperature_mean_mean, max(temperature_mean) AS temperature_mean_max,
    min(temperature_mean) AS temperature_mean_min, stddev_samp(temperature_mean) AS temperature_mean_std,
    avg(temperature_max_mean) AS temperature_max_mean, avg(temperature_min_mean) AS temperature_min_mean,
    sum(precipitation_sum) AS precipitation_sum_total, avg(precipitation_sum) AS precipitation_sum_mean,
    max(precipitation_sum) AS precipitation_sum_max, stddev_samp(precipitation_sum) AS precipitation_sum_std,
    avg(relative_humidity_mean) AS relative_humidity_mean, avg(wind_speed_mean) AS wind_speed_mean,
    avg(solar_radiation_mean) AS solar_radiation_mean
  FROM {{monthly_stats}}
  GROUP BY zone, city, year
)
SELECT a.*,
  temperature_mean_mean - avg(temperature_mean_mean) OVER () AS temperature_anomaly,
  precipitation_sum_total - avg(precipitation_sum_total) OVER () AS precipitation_anomaly
FROM a
