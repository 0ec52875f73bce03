-- Each station-year against its zone's 1991-2020 baseline means, with heat and wetness classes.
WITH a AS (SELECT * FROM {{annual_stats}}),
b AS (
  SELECT zone, avg(temperature_mean_mean) AS baseline_temp, avg(precipitation_sum_total) AS baseline_rain
  FROM a WHERE year BETWEEN 1991 AND 2020 GROUP BY zone
),
x AS (
  SELECT a.zone, a.city, a.year,
    temperature_mean_mean - baseline_temp AS temp_anomaly,
    CASE WHEN baseline_temp = 0 THEN NULL ELSE 100 * (temperature_mean_mean - baseline_temp) / baseline_temp END AS temp_anomaly_percent,
    precipitation_sum_total - baseline_rain AS rain_anomaly,
    CASE WHEN baseline_rain = 0 THEN NULL ELSE 100 * (precipitation_sum_total - baseline_rain) / baseline_rain END AS rain_anomaly_percent
  FROM a JOIN b USING (zone)
)
SELECT zone, city, year, temp_anomaly, temp_anomaly_percent,
  CASE WHEN temp_anomaly IS NULL THEN NULL WHEN temp_anomaly > 1.5 THEN 'Extreme Heat'
       WHEN temp_anomaly > 0.5 THEN 'Moderate Heat' WHEN temp_anomaly > -0.5 THEN 'Normal'
       WHEN temp_anomaly > -1.5 THEN 'Moderate Cool' ELSE 'Extreme Cool' END AS temp_anomaly_class,
  rain_anomaly, rain_anomaly_percent,
  CASE WHEN rain_anomaly_percent IS NULL THEN NULL WHEN rain_anomaly_percent > 30 THEN 'Extreme Wet'
       WHEN rain_anomaly_percent > 10 THEN 'Moderate Wet' WHEN rain_anomaly_percent > -10 THEN 'Normal'
       WHEN rain_anomaly_percent > -30 THEN 'Moderate Dry' ELSE 'Extreme Dry' END AS rain_anomaly_class
FROM x
