-- Grouped current-weather bodies: the nine listed keys of weather[0], main,
-- wind, rain and clouds; temperature from kelvin to Celsius; ts = dt.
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
