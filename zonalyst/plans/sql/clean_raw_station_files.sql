-- Daily rows read from raw station files by each file's own header, then cleaned like landed daily weather.
WITH split AS (
  SELECT folder, file, line_id,
    [CASE WHEN f[1] = '"' THEN replace(regexp_replace(f, '^"|"$', '', 'g'), '""', '"') ELSE f END
     FOR f IN regexp_extract_all(',' || line, ',("(?:[^"]|"")*(?:"|$)|[^,]*)', 1)] AS fields,
    row_number() OVER (PARTITION BY folder, file ORDER BY line_id) AS n,
    bool_or(file = 'all_zones_combined.csv') OVER (PARTITION BY folder) AS combined
  FROM raw_file_lines WHERE trim(line) <> ''
),
used AS (
  SELECT *, regexp_extract(file, '^(.+)_raw\.csv$', 1) AS file_zone FROM split
  WHERE CASE WHEN combined THEN file = 'all_zones_combined.csv' ELSE file LIKE '%_raw.csv' END
),
header AS (
  SELECT folder, file, len(fields) AS width, unnest(fields) AS name, unnest(range(1, len(fields) + 1)) AS place
  FROM used WHERE n = 1
),
layout AS (
  SELECT folder, file, width,
    min(place) FILTER (WHERE "column" = 'zone') AS at_zone,
    min(place) FILTER (WHERE "column" = 'city') AS at_city,
    min(place) FILTER (WHERE "column" = 'date') AS at_date,
    min(place) FILTER (WHERE "column" = 'year') AS at_year,
    min(place) FILTER (WHERE "column" = 'month') AS at_month,
    min(place) FILTER (WHERE "column" = 'day') AS at_day,
    min(place) FILTER (WHERE "column" = 'latitude') AS at_latitude,
    min(place) FILTER (WHERE "column" = 'longitude') AS at_longitude,
    min(place) FILTER (WHERE "column" = 'temperature') AS at_temperature,
    min(place) FILTER (WHERE "column" = 'temperature_max') AS at_temperature_max,
    min(place) FILTER (WHERE "column" = 'temperature_min') AS at_temperature_min,
    min(place) FILTER (WHERE "column" = 'precipitation') AS at_precipitation,
    min(place) FILTER (WHERE "column" = 'relative_humidity') AS at_relative_humidity,
    min(place) FILTER (WHERE "column" = 'wind_speed') AS at_wind_speed,
    min(place) FILTER (WHERE "column" = 'solar_radiation') AS at_solar_radiation
  FROM header JOIN column_names USING (name) GROUP BY folder, file, width
),
rows AS (
  SELECT CASE WHEN file_zone <> '' THEN file_zone ELSE fields[at_zone] END AS zone, fields[at_city] AS city,
    CASE WHEN at_date IS NOT NULL
      THEN coalesce(try_strptime(fields[at_date], '%Y-%m-%d'), try_strptime(fields[at_date], '%Y%m%d'))
      ELSE try_strptime(fields[at_year] || '-' || fields[at_month] || '-' || CASE WHEN at_day IS NULL THEN '1' ELSE fields[at_day] END, '%Y-%m-%d')
    END::DATE AS date,
    try_cast(fields[at_latitude] AS DOUBLE) AS latitude,
    try_cast(fields[at_longitude] AS DOUBLE) AS longitude,
    try_cast(fields[at_temperature] AS DOUBLE) AS temperature,
    try_cast(fields[at_temperature_max] AS DOUBLE) AS temperature_max,
    try_cast(fields[at_temperature_min] AS DOUBLE) AS temperature_min,
    try_cast(fields[at_precipitation] AS DOUBLE) AS precipitation,
    try_cast(fields[at_relative_humidity] AS DOUBLE) AS relative_humidity,
    try_cast(fields[at_wind_speed] AS DOUBLE) AS wind_speed,
    try_cast(fields[at_solar_radiation] AS DOUBLE) AS solar_radiation,
    line_id AS seq, NULL::TIMESTAMP AS ingested_at
  FROM used JOIN layout USING (folder, file) WHERE n > 1 AND len(fields) = width
),
weather_daily AS (SELECT * FROM rows WHERE zone <> '' AND city <> '' AND date IS NOT NULL)
SELECT * FROM {{clean_daily_weather}}
