-- Every daily row (sentinels as NULL) with each measure linearly interpolated by row position
-- within its station (zone, city) in (date, seq) order; trailing gaps repeat the last known value,
-- leading gaps stay NULL. pos is the row's position in that order.
SELECT zone, city, date, latitude, longitude,
  CASE WHEN temperature IS NOT NULL THEN temperature
       WHEN last_value(CASE WHEN temperature IS NOT NULL THEN pos END IGNORE NULLS) OVER up IS NULL THEN NULL
       WHEN first_value(CASE WHEN temperature IS NOT NULL THEN pos END IGNORE NULLS) OVER down IS NULL
         THEN last_value(temperature IGNORE NULLS) OVER up
       ELSE last_value(temperature IGNORE NULLS) OVER up
         + (first_value(temperature IGNORE NULLS) OVER down - last_value(temperature IGNORE NULLS) OVER up)
         * (pos - last_value(CASE WHEN temperature IS NOT NULL THEN pos END IGNORE NULLS) OVER up)
         / (first_value(CASE WHEN temperature IS NOT NULL THEN pos END IGNORE NULLS) OVER down
            - last_value(CASE WHEN temperature IS NOT NULL THEN pos END IGNORE NULLS) OVER up)
  END AS temperature,
  CASE WHEN temperature_max IS NOT NULL THEN temperature_max
       WHEN last_value(CASE WHEN temperature_max IS NOT NULL THEN pos END IGNORE NULLS) OVER up IS NULL THEN NULL
       WHEN first_value(CASE WHEN temperature_max IS NOT NULL THEN pos END IGNORE NULLS) OVER down IS NULL
         THEN last_value(temperature_max IGNORE NULLS) OVER up
       ELSE last_value(temperature_max IGNORE NULLS) OVER up
         + (first_value(temperature_max IGNORE NULLS) OVER down - last_value(temperature_max IGNORE NULLS) OVER up)
         * (pos - last_value(CASE WHEN temperature_max IS NOT NULL THEN pos END IGNORE NULLS) OVER up)
         / (first_value(CASE WHEN temperature_max IS NOT NULL THEN pos END IGNORE NULLS) OVER down
            - last_value(CASE WHEN temperature_max IS NOT NULL THEN pos END IGNORE NULLS) OVER up)
  END AS temperature_max,
  CASE WHEN temperature_min IS NOT NULL THEN temperature_min
       WHEN last_value(CASE WHEN temperature_min IS NOT NULL THEN pos END IGNORE NULLS) OVER up IS NULL THEN NULL
       WHEN first_value(CASE WHEN temperature_min IS NOT NULL THEN pos END IGNORE NULLS) OVER down IS NULL
         THEN last_value(temperature_min IGNORE NULLS) OVER up
       ELSE last_value(temperature_min IGNORE NULLS) OVER up
         + (first_value(temperature_min IGNORE NULLS) OVER down - last_value(temperature_min IGNORE NULLS) OVER up)
         * (pos - last_value(CASE WHEN temperature_min IS NOT NULL THEN pos END IGNORE NULLS) OVER up)
         / (first_value(CASE WHEN temperature_min IS NOT NULL THEN pos END IGNORE NULLS) OVER down
            - last_value(CASE WHEN temperature_min IS NOT NULL THEN pos END IGNORE NULLS) OVER up)
  END AS temperature_min,
  CASE WHEN precipitation IS NOT NULL THEN precipitation
       WHEN last_value(CASE WHEN precipitation IS NOT NULL THEN pos END IGNORE NULLS) OVER up IS NULL THEN NULL
       WHEN first_value(CASE WHEN precipitation IS NOT NULL THEN pos END IGNORE NULLS) OVER down IS NULL
         THEN last_value(precipitation IGNORE NULLS) OVER up
       ELSE last_value(precipitation IGNORE NULLS) OVER up
         + (first_value(precipitation IGNORE NULLS) OVER down - last_value(precipitation IGNORE NULLS) OVER up)
         * (pos - last_value(CASE WHEN precipitation IS NOT NULL THEN pos END IGNORE NULLS) OVER up)
         / (first_value(CASE WHEN precipitation IS NOT NULL THEN pos END IGNORE NULLS) OVER down
            - last_value(CASE WHEN precipitation IS NOT NULL THEN pos END IGNORE NULLS) OVER up)
  END AS precipitation,
  CASE WHEN relative_humidity IS NOT NULL THEN relative_humidity
       WHEN last_value(CASE WHEN relative_humidity IS NOT NULL THEN pos END IGNORE NULLS) OVER up IS NULL THEN NULL
       WHEN first_value(CASE WHEN relative_humidity IS NOT NULL THEN pos END IGNORE NULLS) OVER down IS NULL
         THEN last_value(relative_humidity IGNORE NULLS) OVER up
       ELSE last_value(relative_humidity IGNORE NULLS) OVER up
         + (first_value(relative_humidity IGNORE NULLS) OVER down - last_value(relative_humidity IGNORE NULLS) OVER up)
         * (pos - last_value(CASE WHEN relative_humidity IS NOT NULL THEN pos END IGNORE NULLS) OVER up)
         / (first_value(CASE WHEN relative_humidity IS NOT NULL THEN pos END IGNORE NULLS) OVER down
            - last_value(CASE WHEN relative_humidity IS NOT NULL THEN pos END IGNORE NULLS) OVER up)
  END AS relative_humidity,
  CASE WHEN wind_speed IS NOT NULL THEN wind_speed
       WHEN last_value(CASE WHEN wind_speed IS NOT NULL THEN pos END IGNORE NULLS) OVER up IS NULL THEN NULL
       WHEN first_value(CASE WHEN wind_speed IS NOT NULL THEN pos END IGNORE NULLS) OVER down IS NULL
         THEN last_value(wind_speed IGNORE NULLS) OVER up
       ELSE last_value(wind_speed IGNORE NULLS) OVER up
         + (first_value(wind_speed IGNORE NULLS) OVER down - last_value(wind_speed IGNORE NULLS) OVER up)
         * (pos - last_value(CASE WHEN wind_speed IS NOT NULL THEN pos END IGNORE NULLS) OVER up)
         / (first_value(CASE WHEN wind_speed IS NOT NULL THEN pos END IGNORE NULLS) OVER down
            - last_value(CASE WHEN wind_speed IS NOT NULL THEN pos END IGNORE NULLS) OVER up)
  END AS wind_speed,
  CASE WHEN solar_radiation IS NOT NULL THEN solar_radiation
       WHEN last_value(CASE WHEN solar_radiation IS NOT NULL THEN pos END IGNORE NULLS) OVER up IS NULL THEN NULL
       WHEN first_value(CASE WHEN solar_radiation IS NOT NULL THEN pos END IGNORE NULLS) OVER down IS NULL
         THEN last_value(solar_radiation IGNORE NULLS) OVER up
       ELSE last_value(solar_radiation IGNORE NULLS) OVER up
         + (first_value(solar_radiation IGNORE NULLS) OVER down - last_value(solar_radiation IGNORE NULLS) OVER up)
         * (pos - last_value(CASE WHEN solar_radiation IS NOT NULL THEN pos END IGNORE NULLS) OVER up)
         / (first_value(CASE WHEN solar_radiation IS NOT NULL THEN pos END IGNORE NULLS) OVER down
            - last_value(CASE WHEN solar_radiation IS NOT NULL THEN pos END IGNORE NULLS) OVER up)
  END AS solar_radiation,
  seq, ingested_at, pos
FROM (
  SELECT *, row_number() OVER (PARTITION BY zone, city ORDER BY date, seq) AS pos
  FROM {{nullify_sentinels}}
)
WINDOW up AS (PARTITION BY zone, city ORDER BY pos ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW),
       down AS (PARTITION BY zone, city ORDER BY pos ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING)
