-- Per station: coordinates of the earliest month, mean monthly temperature and rain, number of months.
SELECT zone, city, arg_min(latitude, month_year) AS latitude, arg_min(longitude, month_year) AS longitude,
  avg(temperature_mean) AS avg_temperature, avg(precipitation_sum) AS avg_precipitation, count(*) AS records
FROM {{monthly_stats}}
GROUP BY zone, city
