-- Per zone: baselines, extreme-heat and extreme-dry station-year counts, mean anomalies.
WITH a AS (SELECT * FROM {{annual_stats}}),
b AS (
  SELECT zone, avg(temperature_mean_mean) AS baseline_temp, avg(precipitation_sum_total) AS baseline_rain
  FROM a WHERE year BETWEEN 1991 AND 2020 GROUP BY zone
),
x AS (
  SELECT a.zone, baseline_temp, baseline_rain, temperature_mean_mean - baseline_temp AS temp_anomaly,
    precipitation_sum_total - baseline_rain AS rain_anomaly,
    CASE WHEN baseline_rain = 0 THEN NULL ELSE 100 * (precipitation_sum_total - baseline_rain) / baseline_rain END AS rain_anomaly_percent
  FROM a JOIN b USING (zone)
)
SELECT zone, max(baseline_temp) AS baseline_temp, max(baseline_rain) AS baseline_rain,
  count(*) FILTER (WHERE temp_anomaly > 1.5) AS extreme_heat_frequency,
  count(*) FILTER (WHERE rain_anomaly_percent < -30) AS extreme_dry_frequency,
  avg(temp_anomaly) AS avg_temp_anomaly, avg(rain_anomaly) AS avg_rain_anomaly
FROM x GROUP BY zone
