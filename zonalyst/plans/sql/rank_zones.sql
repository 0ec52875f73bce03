-- Zones by vulnerability score, highest first, ties by zone name, null scores last.
SELECT row_number() OVER (ORDER BY vulnerability_score DESC NULLS LAST, zone)::INTEGER AS rank,
  zone, vulnerability_score, vulnerability_class
FROM {{vulnerability_scores}}
