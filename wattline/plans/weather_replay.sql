-- Weather measurements after 2026-04-01, numbered per sensor by time, in packets of 50.
SELECT sensor_id, CAST((n // 50) AS BIGINT) AS packet_no, CAST(n % 50 AS BIGINT) AS pos, ts, value, unit
FROM (
  SELECT *, row_number() OVER (PARTITION BY sensor_id ORDER BY ts) - 1 AS n
  FROM (
WITH rows AS (
  SELECT * FROM (
WITH f AS (
  SELECT w.fetch_id, w.place, w.fetched_at, w.body
  FROM weather_fetches w JOIN weather_sources s ON w.source_id = s.id
  JOIN source_types t ON s.so_typeid = t.id
  WHERE t.st_name = 'hourly_forecast' AND w.http_status = 200
    AND CASE WHEN json_valid(w.body) THEN json_type(w.body) = 'OBJECT'
             AND coalesce(json_type(w.body, '$.hourly.data') = 'ARRAY', false) ELSE false END
), e AS (
  SELECT fetch_id, place, fetched_at, unnest(json_extract(body, '$.hourly.data[*]')) AS entry FROM f
), p AS (
  SELECT e.*, prop
  FROM e, (VALUES ('cloudCover'), ('humidity'), ('precipProbability'), ('precipIntensity'),
                  ('windSpeed'), ('pressure'), ('temperature'), ('windBearing')) v(prop)
  WHERE json_type(entry) = 'OBJECT'
    AND json_type(entry, '$.' || prop) IN ('UBIGINT', 'BIGINT', 'DOUBLE')
    AND json_type(entry, '$.time') IN ('UBIGINT', 'BIGINT')
)
SELECT fetch_id, 'FIO' AS provider, 'FIO-' || replace(split_part(place, ',', 3), ' ', '-') AS node_name,
       prop AS property,
       'FIO-' || replace(split_part(place, ',', 3), ' ', '-') || '-' || prop AS sensor_id,
       date_trunc('hour', to_timestamp(CAST(entry->>'$.time' AS BIGINT))) AS ts,
       CAST(json_extract_string(entry, '$.' || prop) AS DOUBLE) AS value, fetched_at
FROM p
  )
  UNION ALL BY NAME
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
),
best AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (
      PARTITION BY sensor_id, ts
      ORDER BY CASE WHEN provider = 'FIO' THEN epoch_us(fetched_at) ELSE -epoch_us(fetched_at) END DESC,
               CASE WHEN provider = 'FIO' THEN fetch_id ELSE -fetch_id END DESC) AS rn
    FROM rows)
  WHERE rn = 1
)
SELECT b.provider, b.node_name, b.property, b.sensor_id, b.ts, b.value, c.phenomenon, c.unit, b.fetch_id
FROM best b LEFT JOIN (SELECT DISTINCT layout, channel, phenomenon, unit FROM channel_catalog) c
  ON c.layout = b.provider AND c.channel = b.property
  )
  WHERE ts > TIMESTAMPTZ '2026-04-01 00:00:00+00'
)
