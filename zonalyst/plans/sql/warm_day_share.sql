-- Warm-day share (tx90p) per station-year with the year's own 90th percentile of Tmax.
SELECT zone, city, year, tx_threshold AS threshold, tx90p FROM {{extreme_indices}}
