-- Per station and year: distinct days and months, calendar coverage, rows arriving over 30 days after their day.
SELECT zone, city, year,
  count(DISTINCT date) AS days,
  count(DISTINCT month(date)) AS months,
  count(DISTINCT date) / (CASE WHEN (year % 4 = 0 AND year % 100 <> 0) OR year % 400 = 0 THEN 366 ELSE 365 END)::DOUBLE AS coverage,
  count(*) FILTER (WHERE epoch_us(ingested_at) > ((date - DATE '1970-01-01') + 31)::BIGINT * 86400000000) AS late_rows,
  count(DISTINCT month(date)) >= 10 AS enough_for_extremes
FROM (SELECT *, year(date)::INTEGER AS year FROM weather_daily)
GROUP BY zone, city, year
