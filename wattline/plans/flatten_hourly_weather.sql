-- Hourly forecast bodies: one row per entry and kept numeric property.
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
