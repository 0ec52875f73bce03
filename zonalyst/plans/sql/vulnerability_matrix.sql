-- Zone by measure: the score and three indicators in long form.
WITH s AS (SELECT * FROM {{vulnerability_scores}})
SELECT zone, 'vulnerability_score' AS measure, vulnerability_score AS value FROM s
UNION ALL SELECT zone, 'temp_trend', temp_trend FROM s
UNION ALL SELECT zone, 'rain_trend', rain_trend FROM s
UNION ALL SELECT zone, 'heat_freq', heat_freq FROM s
