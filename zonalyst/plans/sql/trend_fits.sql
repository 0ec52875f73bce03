-- Per zone least-squares fits of yearly temperature and rain on year, without p-values: zones with at
-- least 5 station-years; constant series slope 0; one point null; two points standard error 0.
WITH s AS (
  SELECT y.* FROM {{zone_yearly}} y
  JOIN (SELECT zone FROM {{annual_stats}} GROUP BY zone HAVING count(*) >= 5) e USING (zone)
),
f AS (
  SELECT zone, count(*) AS n_years, min(year)::INTEGER AS start_year, max(year)::INTEGER AS end_year,
    regr_count(temperature, year::DOUBLE) AS tn, regr_sxx(temperature, year::DOUBLE) AS txx,
    regr_syy(temperature, year::DOUBLE) AS tyy, regr_sxy(temperature, year::DOUBLE) AS txy,
    regr_slope(temperature, year::DOUBLE) AS ts, regr_intercept(temperature, year::DOUBLE) AS ti,
    regr_count(precipitation, year::DOUBLE) AS rn, regr_sxx(precipitation, year::DOUBLE) AS rxx,
    regr_syy(precipitation, year::DOUBLE) AS ryy, regr_sxy(precipitation, year::DOUBLE) AS rxy,
    regr_slope(precipitation, year::DOUBLE) AS rs, regr_intercept(precipitation, year::DOUBLE) AS ri
  FROM s GROUP BY zone
),
recent AS (
  SELECT s.zone, avg(temperature) AS recent_temp, avg(precipitation) AS recent_rain
  FROM s JOIN (SELECT zone, max(year) AS last_year FROM s GROUP BY zone) l USING (zone)
  WHERE year >= last_year - 10 GROUP BY s.zone
)
SELECT zone, n_years, start_year, end_year,
  CASE WHEN tn >= 2 AND txx > 0 THEN CASE WHEN tyy = 0 THEN 0.0 ELSE ts END END AS temp_slope,
  CASE WHEN tn >= 2 AND txx > 0 THEN ti END AS temp_intercept,
  CASE WHEN tn >= 2 AND txx > 0 THEN
    CASE WHEN tn <= 2 THEN 0.0 ELSE sqrt(greatest(tyy - txy * txy / txx, 0) / (tn - 2) / txx) END END AS temp_std_error,
  CASE WHEN rn >= 2 AND rxx > 0 THEN CASE WHEN ryy = 0 THEN 0.0 ELSE rs END END AS rain_slope,
  CASE WHEN rn >= 2 AND rxx > 0 THEN ri END AS rain_intercept,
  CASE WHEN rn >= 2 AND rxx > 0 THEN
    CASE WHEN rn <= 2 THEN 0.0 ELSE sqrt(greatest(ryy - rxy * rxy / rxx, 0) / (rn - 2) / rxx) END END AS rain_std_error,
  recent_temp, recent_rain
FROM f LEFT JOIN recent USING (zone)
