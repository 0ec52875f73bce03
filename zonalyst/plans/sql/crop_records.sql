-- Every record of every crop body with a data list, as raw strings, with its position in the list; the
-- item is the first non-blank of item, crop and commodity.
WITH bodies AS (
  SELECT request_id, json_extract(body, '$.data[*]') AS recs
  FROM crop_payloads
  WHERE json_valid(body) AND json_type(body, '$.data') = 'ARRAY'
),
positions AS (
  SELECT request_id, recs, unnest(range(len(recs))) AS position FROM bodies
),
r AS (SELECT request_id, position, recs[position + 1] AS rec FROM positions)
SELECT request_id, position::INTEGER AS position,
  coalesce(
    CASE WHEN trim(rec->>'item') <> '' THEN rec->>'item' END,
    CASE WHEN trim(rec->>'crop') <> '' THEN rec->>'crop' END,
    CASE WHEN trim(rec->>'commodity') <> '' THEN rec->>'commodity' END
  ) AS item,
  rec->>'year' AS year, rec->>'value' AS value, rec->>'unit' AS unit, rec->>'area' AS area
FROM r
