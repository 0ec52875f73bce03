-- Daily rows from landed point-weather responses: usable bodies only (status 200, valid JSON with
-- properties.parameter), the latest fetch per zone, city and year, one row per T2M day; -999 and
-- absent keys as null; zone normalised (trimmed, lower case, runs of spaces or '_' as one '_').
WITH parsed AS (
  SELECT request_id, fetched_at, city, latitude, longitude,
    regexp_replace(lower(trim(region)), '[ _]+', '_', 'g') AS zone,
    CASE WHEN status = 200 AND json_valid(body)
      THEN json_transform(json_extract(body, '$.properties.parameter'), '"MAP(VARCHAR, MAP(VARCHAR, DOUBLE))"')
    END AS p
  FROM weather_payloads
),
days AS (
  SELECT request_id, fetched_at, city, latitude, longitude, zone, p, unnest(map_keys(p['T2M'])) AS k
  FROM parsed WHERE p IS NOT NULL
),
dated AS (
  SELECT *, try_strptime(k, '%Y%m%d')::DATE AS date FROM days
),
ranked AS (
  SELECT *, dense_rank() OVER (PARTITION BY zone, city, year(date) ORDER BY fetched_at DESC, request_id DESC) AS r
  FROM dated WHERE date IS NOT NULL
)
SELECT zone, city, date, latitude, longitude,
  nullif(p['T2M'][k], -999) AS temperature,
  nullif(p['T2M_MAX'][k], -999) AS temperature_max,
  nullif(p['T2M_MIN'][k], -999) AS temperature_min,
  nullif(p['PRECTOTCORR'][k], -999) AS precipitation,
  nullif(p['RH2M'][k], -999) AS relative_humidity
FROM ranked WHERE r = 1
