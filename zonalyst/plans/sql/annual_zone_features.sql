-- Per zone and year features of the monthly zone climate.
SELECT zone, year(month)::INTEGER AS year, coalesce(sum(precipitation_total), 0) AS annual_rainfall_mm,
  coalesce(stddev_samp(precipitation_total), 0) AS rainfall_std_mm, avg(temperature_mean) AS mean_temp_c,
  max(temperature_max) AS max_temp_c, min(temperature_min) AS min_temp_c
FROM {{monthly_zone_climate}}
GROUP BY zone, year(month)
