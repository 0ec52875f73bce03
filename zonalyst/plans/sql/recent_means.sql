-- Per zone means of yearly temperature and rain over years >= last year - 10.
WITH y AS (SELECT *, max(year) OVER (PARTITION BY zone) AS last_year FROM {{zone_yearly}})
SELECT zone, last_year, avg(temperature) AS recent_temp, avg(precipitation) AS recent_rain
FROM y WHERE year >= last_year - 10
GROUP BY zone, last_year
