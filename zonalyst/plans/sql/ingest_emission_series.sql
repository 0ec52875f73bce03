-- National CO2 emissions (kt) per year: the latest fetch wins, then the first record of its list; nulls kept.
SELECT year, value AS co2_emissions_kt FROM (
  SELECT year, value,
    row_number() OVER (PARTITION BY year ORDER BY fetched_at DESC, request_id DESC, position) AS rn
  FROM {{indicator_records}}
  WHERE code = 'EN.CARBON.KT' AND year IS NOT NULL
) WHERE rn = 1
