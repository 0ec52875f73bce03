-- One row: zones analysed, warming (> 0.2 °C/decade) and drying (< 0 mm/decade) counts, mean trends
-- rounded to 3 and 1 places, and the extreme zones.
SELECT count(*) AS zones_analyzed,
  count(*) FILTER (WHERE temp_slope * 10 > 0.2) AS zones_warming,
  count(*) FILTER (WHERE rain_slope * 10 < 0) AS zones_drying,
  round(avg(temp_slope * 10)::DECIMAL(38, 9), 3)::DOUBLE AS avg_temp_increase,
  round(avg(rain_slope * 10)::DECIMAL(38, 9), 1)::DOUBLE AS avg_rain_change,
  any_value(e.most_vulnerable_zone) AS most_vulnerable_zone,
  any_value(e.least_vulnerable_zone) AS least_vulnerable_zone
FROM {{trend_fits}} CROSS JOIN {{extreme_zones}} e
