-- The first delivered row (smallest seq) per station and day.
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY zone, city, date ORDER BY seq) AS rn FROM weather_daily
) WHERE rn = 1
