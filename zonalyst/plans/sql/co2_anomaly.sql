-- Monthly CO2 (one row per month, the smallest line number) minus its 1981-2010 mean.
WITH m AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY year, month ORDER BY line_no) AS rn
    FROM {{ingest_co2_monthly}} WHERE average > 0
  ) WHERE rn = 1
),
b AS (SELECT avg(average) AS baseline FROM m WHERE year BETWEEN 1981 AND 2010)
SELECT date, average, baseline, average - baseline AS co2_anomaly FROM m CROSS JOIN b
