-- Per fetch of current conditions: rows, rows new to the store (no earlier
-- fetch gave the key), and whether the whole packet was new.
WITH rows AS (
  SELECT * FROM (
WITH f AS (
  SELECT w.fetch_id, w.fetched_at, w.body
  FROM weather_fetches w JOIN weather_sources s ON w.source_id = s.id
  JOIN source_types t ON s.so_typeid = t.id
  WHERE t.st_name = 'current_conditions' AND w.http_status = 200
    AND CASE WHEN json_valid(w.body) THEN json_type(w.body) = 'OBJECT'
             AND coalesce(json_type(w.body, '$.data.current_condition') = 'ARRAY', false)
             AND json_array_length(w.body, '$.data.current_condition') > 0 ELSE false END
), c AS (
  SELECT fetch_id, fetched_at, json_extract(body, '$.data.current_condition[0]') AS cond,
         'WWO-' || replace(json_extract_string(body, '$.data.nearest_area[0].areaName[0].value'), ' ', '-') AS node_name
  FROM f
), kv AS (
  SELECT c.*, unnest(json_keys(cond)) AS property FROM c WHERE json_type(cond) = 'OBJECT'
)
SELECT fetch_id, 'WWO' AS provider, node_name, property, node_name || '-' || property AS sensor_id,
       strptime(json_extract_string(cond, '$.localObsDateTime'), '%Y-%m-%d %I:%M %p')::TIMESTAMP AT TIME ZONE 'UTC' AS ts,
       CAST(json_extract_string(cond, '$."' || property || '"') AS DOUBLE) AS value, fetched_at
FROM kv
WHERE json_type(cond, '$."' || property || '"') NOT IN ('ARRAY', 'OBJECT', 'NULL')
  AND regexp_full_match(json_extract_string(cond, '$."' || property || '"'), '[+-]?[0-9]+(\.[0-9]+)?')
  )
  UNION ALL BY NAME
  SELECT * FROM (
WITH f AS (
  SELECT w.fetch_id, w.fetched_at, w.body
  FROM weather_fetches w JOIN weather_sources s ON w.source_id = s.id
  JOIN source_types t ON s.so_typeid = t.id
  WHERE t.st_name = 'grouped_current' AND w.http_status = 200 AND json_valid(w.body)
    AND json_type(w.body) = 'OBJECT' AND json_type(w.body, '$.dt') IN ('UBIGINT', 'BIGINT', 'DOUBLE')
), kv AS (
  SELECT f.fetch_id, f.fetched_at, f.body, g.grp, k.key
  FROM f, (VALUES ('$.weather[0]'), ('$.main'), ('$.wind'), ('$.rain'), ('$.clouds')) g(grp),
       (VALUES ('all'), ('humidity'), ('3h'), ('1h'), ('pressure'), ('temp'), ('id'), ('deg'), ('speed')) k(key)
  WHERE json_type(f.body, g.grp || '."' || k.key || '"') IN ('UBIGINT', 'BIGINT', 'DOUBLE')
)
SELECT fetch_id, 'OWM' AS provider,
       replace('OWM-' || (body->>'$.name') || '-' || (body->>'$.id'), ' ', '-') AS node_name,
       key AS property,
       replace('OWM-' || (body->>'$.name') || '-' || (body->>'$.id'), ' ', '-') || '-' || key AS sensor_id,
       to_timestamp(CAST(body->>'$.dt' AS DOUBLE)) AS ts,
       CAST(json_extract_string(body, grp || '."' || key || '"') AS DOUBLE)
         - CASE WHEN key = 'temp' THEN 273.15 ELSE 0 END AS value,
       fetched_at
FROM kv
  )
), firsts AS (
  SELECT sensor_id, ts, arg_min(fetch_id, (fetched_at, fetch_id)) AS first_fetch
  FROM rows GROUP BY 1, 2
)
SELECT r.fetch_id, r.provider, count(*) AS n_rows,
       count(*) FILTER (WHERE r.fetch_id = f.first_fetch) AS n_new,
       count(*) = count(*) FILTER (WHERE r.fetch_id = f.first_fetch) AS forwarded
FROM rows r JOIN firsts f USING (sensor_id, ts)
GROUP BY r.fetch_id, r.provider
