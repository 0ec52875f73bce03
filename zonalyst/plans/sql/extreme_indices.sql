-- Seven yearly extreme-weather indices per station-year whose cleaned rows cover at least 10 distinct months.
-- Percentiles interpolate linearly between order statistics; runs and 5-row windows follow date order.
WITH d AS (
  SELECT zone, city, year, month, date, temperature_max AS tx, temperature_min AS tn, precipitation AS rain,
    row_number() OVER (PARTITION BY zone, city, year ORDER BY date) AS pos
  FROM {{clean_daily_weather}}
),
groups AS (
  SELECT zone, city, year FROM d GROUP BY zone, city, year HAVING count(DISTINCT month) >= 10
),
g AS (SELECT d.* FROM d JOIN groups USING (zone, city, year)),
thr AS (
  SELECT zone, city, year, quantile_cont(tx, 0.9) AS tx_t, quantile_cont(tn, 0.9) AS tn_t,
    quantile_cont(rain, 0.95) AS r_t
  FROM g GROUP BY zone, city, year
),
islands AS (
  SELECT zone, city, year, rain < 1 AS dry,
    pos - row_number() OVER (PARTITION BY zone, city, year, rain < 1 ORDER BY pos) AS island
  FROM g WHERE rain IS NOT NULL
),
spells AS (
  SELECT zone, city, year, max(CASE WHEN dry THEN n END) AS cdd, max(CASE WHEN NOT dry THEN n END) AS cwd
  FROM (SELECT zone, city, year, dry, island, count(*) AS n FROM islands GROUP BY zone, city, year, dry, island)
  GROUP BY zone, city, year
),
five AS (
  SELECT zone, city, year, max(CASE WHEN k = 5 THEN s END) AS rx5day
  FROM (
    SELECT zone, city, year, sum(rain) OVER w AS s, count(rain) OVER w AS k FROM g
    WINDOW w AS (PARTITION BY zone, city, year ORDER BY pos ROWS BETWEEN 4 PRECEDING AND CURRENT ROW)
  )
  GROUP BY zone, city, year
),
per_group AS (
  SELECT g.zone, g.city, g.year, any_value(thr.tx_t) AS tx_threshold, any_value(thr.tn_t) AS tn_threshold,
    any_value(thr.r_t) AS r_threshold,
    CASE WHEN count(tx) > 0 THEN 100.0 * count(*) FILTER (WHERE tx > thr.tx_t) / count(tx) END AS tx90p,
    CASE WHEN count(tn) > 0 THEN 100.0 * count(*) FILTER (WHERE tn > thr.tn_t) / count(tn) END AS tn90p,
    coalesce(sum(rain) FILTER (WHERE rain > thr.r_t), 0.0) AS r95p,
    max(rain) AS rx1day
  FROM g JOIN thr USING (zone, city, year)
  GROUP BY g.zone, g.city, g.year
)
SELECT p.zone, p.city, p.year::INTEGER AS year, p.tx_threshold, p.tn_threshold, p.r_threshold,
  p.tx90p, p.tn90p, p.r95p, coalesce(s.cdd, 0)::BIGINT AS cdd, coalesce(s.cwd, 0)::BIGINT AS cwd,
  p.rx1day, f.rx5day
FROM per_group p
LEFT JOIN spells s USING (zone, city, year)
JOIN five f USING (zone, city, year)
