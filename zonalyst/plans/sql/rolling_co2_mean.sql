-- Trailing 12-row mean of monthly CO2; NULL until 11 rows precede the row.
SELECT date, co2, CASE WHEN count(*) OVER w = 12 THEN avg(co2) OVER w END AS rolling_mean
FROM {{co2_months}}
WINDOW w AS (ORDER BY date ROWS BETWEEN 11 PRECEDING AND CURRENT ROW)
