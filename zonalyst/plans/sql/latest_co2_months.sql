-- The 12 most recent months of the strict CO2 parse; rank 1 is the latest.
SELECT * FROM (
  SELECT row_number() OVER (ORDER BY date DESC)::INTEGER AS rank, date, co2 FROM {{co2_months}}
) WHERE rank <= 12
