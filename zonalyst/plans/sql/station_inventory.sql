-- Per zone: distinct stations and station-days, all rows, first and last day.
SELECT d.zone, d.stations, d.station_days, r.rows, r.first_date, r.last_date
FROM (
  SELECT zone, count(DISTINCT city) AS stations, count(*) AS station_days
  FROM (SELECT DISTINCT zone, city, date FROM weather_daily) GROUP BY zone
) d
JOIN (
  SELECT zone, count(*) AS rows, min(date) AS first_date, max(date) AS last_date FROM weather_daily GROUP BY zone
) r USING (zone)
