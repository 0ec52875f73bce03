-- Per zone five indicators capped at 1 (null stays null), the weighted score over the known ones
-- (weights 0.3, 0.2, 0.2, 0.2, 0.1), rounded to one place, and its class from the unrounded score.
WITH i AS (
  SELECT t.zone,
    CASE WHEN t.temp_slope IS NOT NULL THEN least(abs(t.temp_slope * 10) / 1.0, 1.0) END AS temp_trend,
    CASE WHEN t.rain_slope IS NOT NULL THEN least(abs(t.rain_slope * 10) / 100.0, 1.0) END AS rain_trend,
    CASE WHEN a.extreme_heat_frequency IS NOT NULL THEN least(a.extreme_heat_frequency / 10.0, 1.0) END AS heat_freq,
    CASE WHEN a.extreme_dry_frequency IS NOT NULL THEN least(a.extreme_dry_frequency / 10.0, 1.0) END AS dry_freq,
    CASE WHEN t.temp_std_error IS NOT NULL THEN least(t.temp_std_error / 0.5, 1.0) END AS temp_var
  FROM {{trend_fits}} t JOIN {{anomaly_summary}} a USING (zone)
),
s AS (
  SELECT *,
    100 * (coalesce(0.3 * temp_trend, 0) + coalesce(0.2 * rain_trend, 0) + coalesce(0.2 * heat_freq, 0)
      + coalesce(0.2 * dry_freq, 0) + coalesce(0.1 * temp_var, 0))
    / nullif((CASE WHEN temp_trend IS NULL THEN 0 ELSE 0.3 END) + (CASE WHEN rain_trend IS NULL THEN 0 ELSE 0.2 END)
      + (CASE WHEN heat_freq IS NULL THEN 0 ELSE 0.2 END) + (CASE WHEN dry_freq IS NULL THEN 0 ELSE 0.2 END)
      + (CASE WHEN temp_var IS NULL THEN 0 ELSE 0.1 END), 0) AS score
  FROM i
)
SELECT zone, round(score::DECIMAL(38, 9), 1)::DOUBLE AS vulnerability_score,
  CASE WHEN score IS NULL THEN NULL WHEN score >= 70 THEN 'Very High' WHEN score >= 50 THEN 'High'
       WHEN score >= 30 THEN 'Moderate' ELSE 'Low' END AS vulnerability_class,
  temp_trend, rain_trend, heat_freq, dry_freq, temp_var
FROM s
