-- One strictly parsed CO2 row per month: the one with the smallest line number.
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY year, month ORDER BY line_no) AS rn FROM {{ingest_co2_valid}}
) WHERE rn = 1
