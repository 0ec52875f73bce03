-- Fitted temperature at each zone's first and last year.
SELECT zone, start_year, end_year, temp_intercept + temp_slope * start_year AS fitted_start,
  temp_intercept + temp_slope * end_year AS fitted_end
FROM {{trend_fits}}
