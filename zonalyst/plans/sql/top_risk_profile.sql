-- The first-ranked zone's four indicators (no temperature variability) in percent.
WITH top AS (
  SELECT s.* FROM {{vulnerability_scores}} s
  JOIN (SELECT zone FROM {{rank_zones}} WHERE rank = 1) r USING (zone)
)
SELECT zone, 'temp_trend' AS indicator, temp_trend * 100 AS value FROM top
UNION ALL SELECT zone, 'rain_trend', rain_trend * 100 FROM top
UNION ALL SELECT zone, 'heat_freq', heat_freq * 100 FROM top
UNION ALL SELECT zone, 'dry_freq', dry_freq * 100 FROM top
