-- Very-wet-day rain (r95p) per station-year with the year's own 95th rain percentile.
SELECT zone, city, year, r_threshold AS threshold, r95p FROM {{extreme_indices}}
