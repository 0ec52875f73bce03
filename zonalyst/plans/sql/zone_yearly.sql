-- Unweighted mean over a zone's stations per year of annual temperature and rain.
SELECT zone, year, avg(temperature_mean_mean) AS temperature, avg(precipitation_sum_total) AS precipitation,
  count(*) AS cities
FROM {{annual_stats}}
GROUP BY zone, year
