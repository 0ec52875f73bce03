-- The most and the least vulnerable zone by rounded score, ties to the alphabetically first zone.
SELECT
  (SELECT zone FROM {{vulnerability_scores}} WHERE vulnerability_score IS NOT NULL
   ORDER BY vulnerability_score DESC, zone LIMIT 1) AS most_vulnerable_zone,
  (SELECT zone FROM {{vulnerability_scores}} WHERE vulnerability_score IS NOT NULL
   ORDER BY vulnerability_score ASC, zone LIMIT 1) AS least_vulnerable_zone
