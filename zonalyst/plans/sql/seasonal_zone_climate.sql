-- Per zone, year and season from cleaned days, stations pooled.
SELECT zone, year, season, avg(temperature) AS temperature_mean, coalesce(sum(precipitation), 0.0) AS precipitation_total
FROM {{clean_daily_weather}}
GROUP BY zone, year, season
