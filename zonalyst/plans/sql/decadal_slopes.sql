-- Per zone 10 x least-squares slope on year over all pooled station-years; 0 below two distinct years.
SELECT zone,
  CASE WHEN count(DISTINCT year) < 2 THEN 0 ELSE coalesce(regr_slope(temperature_mean_mean, year) * 10, 0) END AS temp_trend_per_decade,
  CASE WHEN count(DISTINCT year) < 2 THEN 0 ELSE coalesce(regr_slope(precipitation_sum_total, year) * 10, 0) END AS rain_trend_per_decade
FROM {{annual_stats}}
GROUP BY zone
