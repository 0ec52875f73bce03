-- Per zone counts, annual means and spreads, warmest and coolest month, year span and pooled slopes.
WITH m AS (
  SELECT zone, count(*) AS records, count(DISTINCT city) AS cities, count(DISTINCT year) AS years,
    max(temperature_mean) AS max_temperature, min(temperature_mean) AS min_temperature,
    min(year) AS start_year, max(year) AS end_year
  FROM {{monthly_stats}} GROUP BY zone
),
a AS (
  SELECT zone, avg(temperature_mean_mean) AS avg_temperature, stddev_samp(temperature_mean_mean) AS temperature_std,
    avg(precipitation_sum_total) AS avg_precipitation, stddev_samp(precipitation_sum_total) AS precipitation_std,
    CASE WHEN count(DISTINCT year) < 2 THEN 0 ELSE coalesce(regr_slope(temperature_mean_mean, year) * 10, 0) END AS temp_trend_per_decade,
    CASE WHEN count(DISTINCT year) < 2 THEN 0 ELSE coalesce(regr_slope(precipitation_sum_total, year) * 10, 0) END AS rain_trend_per_decade
  FROM {{annual_stats}} GROUP BY zone
)
SELECT m.zone, records, cities, years, avg_temperature, temperature_std, avg_precipitation, precipitation_std,
  max_temperature, min_temperature, start_year, end_year, temp_trend_per_decade, rain_trend_per_decade
FROM m JOIN a USING (zone)
