-- Calendar-year mean of the monthly CO2 averages above 0 (missing markers left out), with the month count.
SELECT year, avg(average) AS co2_ppm, count(*) AS months
FROM {{ingest_co2_monthly}}
WHERE average > 0
GROUP BY year
