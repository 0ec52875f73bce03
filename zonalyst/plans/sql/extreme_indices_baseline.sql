-- Warm-day and warm-night shares per station-year against per-station 1991-2020 thresholds.
WITH d AS (SELECT * FROM {{clean_daily_weather}}),
thr AS (
  SELECT zone, city, quantile_cont(temperature_max, 0.9) AS tx_t, quantile_cont(temperature_min, 0.9) AS tn_t
  FROM d WHERE year BETWEEN 1991 AND 2020 GROUP BY zone, city
)
SELECT d.zone, d.city, d.year,
  CASE WHEN count(temperature_max) > 0
       THEN 100.0 * count(*) FILTER (WHERE temperature_max > tx_t) / count(temperature_max) END AS tx90p,
  CASE WHEN count(temperature_min) > 0
       THEN 100.0 * count(*) FILTER (WHERE temperature_min > tn_t) / count(temperature_min) END AS tn90p
FROM d JOIN thr USING (zone, city)
GROUP BY d.zone, d.city, d.year
HAVING count(DISTINCT month) >= 10
