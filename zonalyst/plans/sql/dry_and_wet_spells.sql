-- Longest dry (rain < 1 mm) and wet (rain >= 1 mm) runs of consecutive rows per station-year.
SELECT zone, city, year, cdd, cwd FROM {{extreme_indices}}
