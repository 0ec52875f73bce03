-- Every scored zone by rank, with display name, both trends and both recent means (0 when missing).
SELECT r.rank, r.zone, replace(r.zone, '_', ' ') AS display_name, r.vulnerability_score,
  coalesce(t.temp_slope * 10, 0) AS temp_trend_per_decade, coalesce(t.rain_slope * 10, 0) AS rain_trend_per_decade,
  coalesce(t.recent_temp, 0) AS recent_temp, coalesce(t.recent_rain, 0) AS recent_rain
FROM {{rank_zones}} r LEFT JOIN {{trend_fits}} t USING (zone)
