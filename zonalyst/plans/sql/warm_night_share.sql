-- Warm-night share (tn90p) per station-year with the year's own 90th percentile of Tmin.
SELECT zone, city, year, tn_threshold AS threshold, tn90p FROM {{extreme_indices}}
