-- The processing summary per zone with the report totals on every row; means to 2 places, the
-- temperature trend to 3 and the rain trend to 1, half away from zero on the decimal value.
SELECT zone, (count(*) OVER ())::BIGINT AS zones_processed, (sum(cities) OVER ())::BIGINT AS total_cities,
  (sum(records) OVER ())::BIGINT AS total_records,
  CAST(min(start_year) OVER () AS VARCHAR) || '-' || CAST(max(end_year) OVER () AS VARCHAR) AS time_period,
  cities, records, round(avg_temperature::DECIMAL(38, 9), 2)::DOUBLE AS avg_temperature, round(avg_precipitation::DECIMAL(38, 9), 2)::DOUBLE AS avg_precipitation,
  round(temp_trend_per_decade::DECIMAL(38, 9), 3)::DOUBLE AS temp_trend_per_decade, round(rain_trend_per_decade::DECIMAL(38, 9), 1)::DOUBLE AS rain_trend_per_decade
FROM {{zone_statistics}}
