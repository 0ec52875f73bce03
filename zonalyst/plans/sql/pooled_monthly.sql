-- Monthly mean temperature and total rain over all zones, every month of the span present, stamped on its last day.
WITH agg AS (
  SELECT date_trunc('month', date)::DATE AS m, avg(temperature) AS temperature_mean, sum(precipitation) AS precipitation_total
  FROM {{clean_daily_weather}} GROUP BY date_trunc('month', date)
),
spine AS (SELECT unnest(generate_series(min(m), max(m), INTERVAL 1 MONTH))::DATE AS m FROM agg)
SELECT last_day(spine.m) AS month_end, temperature_mean, coalesce(precipitation_total, 0) AS precipitation_total
FROM spine LEFT JOIN agg USING (m)
