-- Per zone and month with 12 earlier months: those months' [temperature, rain] in order, and the month's temperature.
WITH w AS (
  SELECT zone, month AS target_month, temperature_mean AS target,
    list([temperature_mean, precipitation_total]) OVER (
      PARTITION BY zone ORDER BY month ROWS BETWEEN 12 PRECEDING AND 1 PRECEDING
    ) AS features
  FROM {{monthly_zone_climate}}
)
SELECT zone, target_month, features, target FROM w WHERE len(features) = 12
