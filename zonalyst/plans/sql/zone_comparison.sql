-- Zones with both a trend and a score: display name, trends as fixed-point text (rain signed), score to one place.
SELECT t.zone, replace(t.zone, '_', ' ') AS display_name,
  printf('%.3f', round((t.temp_slope * 10)::DECIMAL(38, 9), 3)::DOUBLE) AS temp_trend,
  printf('%+.1f', round((t.rain_slope * 10)::DECIMAL(38, 9), 1)::DOUBLE) AS rain_trend,
  printf('%.1f', s.vulnerability_score) AS score, s.vulnerability_class
FROM {{trend_fits}} t JOIN {{vulnerability_scores}} s USING (zone)
