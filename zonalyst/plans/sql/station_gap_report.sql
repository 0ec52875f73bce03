-- Unbroken runs of days without a row between the first and last date of each station.
WITH days AS (SELECT DISTINCT zone, city, date FROM weather_daily),
spans AS (SELECT zone, city, min(date) AS first_date, max(date) AS last_date FROM days GROUP BY zone, city),
calendar AS (
  SELECT zone, city, first_date, last_date, unnest(generate_series(first_date, last_date, INTERVAL 1 DAY))::DATE AS date FROM spans
),
absent AS (
  SELECT c.*, c.date - (row_number() OVER (PARTITION BY zone, city ORDER BY date))::INTEGER AS run
  FROM calendar c ANTI JOIN days USING (zone, city, date)
)
SELECT zone, city, min(date) AS start_date, max(date) AS end_date, count(*) AS days,
  any_value(last_date - first_date + 1)::BIGINT AS series_days
FROM absent GROUP BY zone, city, run
