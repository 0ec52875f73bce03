-- Every data line of the CO2 text record with integer year and month, dated on day 15; other fields
-- as written (missing markers kept), null where absent or not numeric.
WITH f AS (
  SELECT line_no, string_split_regex(regexp_replace(line, '^\s+|\s+$', '', 'g'), '\s+') AS f
  FROM co2_lines
  WHERE length(regexp_replace(line, '^\s+|\s+$', '', 'g')) > 0
    AND NOT starts_with(regexp_replace(line, '^\s+|\s+$', '', 'g'), '#')
),
p AS (
  SELECT line_no, f,
    CASE WHEN regexp_matches(f[1], '^[+-]?\d+$') THEN f[1]::INTEGER END AS year,
    CASE WHEN regexp_matches(f[2], '^[+-]?\d+$') THEN f[2]::INTEGER END AS month
  FROM f
)
SELECT line_no, make_date(year, month, 15) AS date, year, month,
  TRY_CAST(f[3] AS DOUBLE) AS decimal_date, TRY_CAST(f[4] AS DOUBLE) AS average,
  TRY_CAST(f[5] AS DOUBLE) AS de_seasonalized,
  CASE WHEN regexp_matches(f[6], '^[+-]?\d+$') THEN f[6]::INTEGER END AS ndays,
  TRY_CAST(f[7] AS DOUBLE) AS stdev, TRY_CAST(f[8] AS DOUBLE) AS uncertainty
FROM p
WHERE year IS NOT NULL AND month BETWEEN 1 AND 12
