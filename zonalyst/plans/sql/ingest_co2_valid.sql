-- Strict CO2 parse: data lines with 4+ fields, numeric year, month and CO2 > 0, from 1990, dated on day 1.
WITH f AS (
  SELECT line_no, string_split_regex(regexp_replace(line, '^\s+|\s+$', '', 'g'), '\s+') AS f
  FROM co2_lines
  WHERE length(regexp_replace(line, '^\s+|\s+$', '', 'g')) > 0
    AND NOT starts_with(regexp_replace(line, '^\s+|\s+$', '', 'g'), '#')
),
p AS (
  SELECT line_no, TRY_CAST(f[1] AS DOUBLE) AS y, TRY_CAST(f[2] AS DOUBLE) AS m, TRY_CAST(f[4] AS DOUBLE) AS co2
  FROM f WHERE len(f) >= 4
)
SELECT line_no, trunc(y)::INTEGER AS year, trunc(m)::INTEGER AS month, co2,
  make_date(trunc(y)::INTEGER, trunc(m)::INTEGER, 1) AS date
FROM p
WHERE y IS NOT NULL AND m IS NOT NULL AND co2 IS NOT NULL AND NOT isnan(co2) AND co2 > 0 AND y >= 1990
  AND trunc(m) BETWEEN 1 AND 12
