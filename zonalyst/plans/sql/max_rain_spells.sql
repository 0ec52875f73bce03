-- Wettest day and wettest five consecutive known rows per station-year.
SELECT zone, city, year, rx1day, rx5day FROM {{extreme_indices}}
