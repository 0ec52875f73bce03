-- Every record of every well-formed indicator body (a two-element array with a record list).
WITH b AS (
  SELECT request_id, code, fetched_at, json_extract(body, '$[1][*]') AS recs
  FROM indicator_payloads
  WHERE json_valid(body) AND json_array_length(body) = 2 AND json_type(body, '$[1]') = 'ARRAY'
),
p AS (SELECT request_id, code, fetched_at, recs, unnest(range(len(recs))) AS position FROM b),
r AS (SELECT request_id, code, fetched_at, position, recs[position + 1] AS rec FROM p)
SELECT request_id, fetched_at, coalesce(rec->>'$.indicator.id', code) AS code, position,
  trunc(TRY_CAST(rec->>'date' AS DOUBLE))::INTEGER AS year, TRY_CAST(rec->>'value' AS DOUBLE) AS value
FROM r
