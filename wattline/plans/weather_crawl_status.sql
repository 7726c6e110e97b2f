-- Per source: 'place=ok;' summary of each place's latest fetch in byte
-- order of place, the last attempt and the last successful fetch.
WITH f AS (
  SELECT source_id, place, fetch_id, fetched_at,
         coalesce(http_status = 200 AND CASE WHEN json_valid(body)
                  THEN json_type(body) = 'OBJECT' AND json_extract(body, '$.error') IS NULL
                  ELSE false END, false) AS ok
  FROM weather_fetches
), latest AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY source_id, place
                                 ORDER BY fetched_at DESC, fetch_id DESC) AS rn FROM f)
  WHERE rn = 1
), summary AS (
  SELECT source_id,
         string_agg(place || '=' || CASE WHEN ok THEN 'ok' ELSE 'error' END || ';', ''
                    ORDER BY encode(place)) AS summary
  FROM latest GROUP BY source_id
), times AS (
  SELECT source_id, max(fetched_at) AS last_attempt,
         max(fetched_at) FILTER (WHERE ok) AS last_success
  FROM f GROUP BY source_id
)
SELECT s.id AS source_id, coalesce(summary, '') AS summary, last_attempt, last_success
FROM weather_sources s LEFT JOIN summary ON summary.source_id = s.id
LEFT JOIN times ON times.source_id = s.id
