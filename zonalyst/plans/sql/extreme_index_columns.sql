-- The seven indices without their thresholds.
SELECT zone, city, year, tx90p, tn90p, r95p, cdd, cwd, rx1day, rx5day FROM {{extreme_indices}}
