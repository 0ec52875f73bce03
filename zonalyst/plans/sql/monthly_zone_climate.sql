-- Per zone and calendar month (stations pooled), every month of the zone's span present.
WITH agg AS (
  SELECT zone, date_trunc('month', date)::DATE AS month, avg(temperature) AS temperature_mean,
    max(temperature_max) AS temperature_max, min(temperature_min) AS temperature_min,
    sum(precipitation) AS precipitation_total
  FROM {{clean_daily_weather}} GROUP BY zone, date_trunc('month', date)
),
spine AS (
  SELECT zone, unnest(generate_series(min(month), max(month), INTERVAL 1 MONTH))::DATE AS month FROM agg GROUP BY zone
)
SELECT spine.zone, spine.month, temperature_mean, temperature_max, temperature_min,
  coalesce(precipitation_total, 0) AS precipitation_total
FROM spine LEFT JOIN agg USING (zone, month)
