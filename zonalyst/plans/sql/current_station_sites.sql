-- The latest registration per station name and zone (ties: larger station_id).
SELECT zone, city, station_id, latitude, longitude, elevation_m, opened FROM (
  SELECT *, row_number() OVER (PARTITION BY zone, city ORDER BY registered_at DESC, station_id DESC) AS rn
  FROM station_sites
) WHERE rn = 1
