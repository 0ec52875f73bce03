-- Cleaned daily weather: interpolated rows, remaining gaps filled with the column mean over all
-- interpolated rows, then the smallest seq per station and day (the first copy in row order), with calendar columns and season.
WITH interp AS (SELECT * FROM {{interpolated_daily_rows}}),
means AS (
  SELECT avg(latitude) AS m_lat, avg(longitude) AS m_lon, avg(temperature) AS m_t, avg(temperature_max) AS m_tx,
    avg(temperature_min) AS m_tn, avg(precipitation) AS m_p, avg(relative_humidity) AS m_rh,
    avg(wind_speed) AS m_ws, avg(solar_radiation) AS m_sr
  FROM interp
),
filled AS (
  SELECT zone, city, date, seq,
    coalesce(latitude, m_lat) AS latitude, coalesce(longitude, m_lon) AS longitude,
    coalesce(temperature, m_t) AS temperature, coalesce(temperature_max, m_tx) AS temperature_max,
    coalesce(temperature_min, m_tn) AS temperature_min, coalesce(precipitation, m_p) AS precipitation,
    coalesce(relative_humidity, m_rh) AS relative_humidity, coalesce(wind_speed, m_ws) AS wind_speed,
    coalesce(solar_radiation, m_sr) AS solar_radiation,
    row_number() OVER (PARTITION BY zone, city, date ORDER BY seq, pos) AS rn
  FROM interp CROSS JOIN means
)
SELECT zone, city, date, year(date)::INTEGER AS year, month(date)::INTEGER AS month,
  quarter(date)::INTEGER AS quarter,
  CASE WHEN month(date) IN (12, 1, 2) THEN 'Dry Season (Dec-Feb)'
       WHEN month(date) IN (3, 4, 5) THEN 'Early Rainy Season (Mar-May)'
       WHEN month(date) IN (6, 7, 8, 9) THEN 'Peak Rainy Season (Jun-Sep)'
       ELSE 'Late Rainy Season (Oct-Nov)' END AS season,
  latitude, longitude, temperature, temperature_max, temperature_min, precipitation,
  relative_humidity, wind_speed, solar_radiation, seq
FROM filled WHERE rn = 1
