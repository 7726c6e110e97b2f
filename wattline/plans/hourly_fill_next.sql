-- Power series on whole hours, each slot taking the first reading at or after it.
WITH pc AS (
  SELECT m.node_id || '-' || replace(c.phenomenon, ' ', '-') || '-pc' AS sensor_id,
         to_timestamp(m.stamp) AS ts, m.value
  FROM (SELECT node_id, stamp,
               coalesce(arg_min(pc, seq) FILTER (WHERE pc IS NOT NULL AND pc <> 0),
                        CASE WHEN bool_or(pc = 0) THEN 0.0 END) AS value
        FROM meter_readings GROUP BY node_id, stamp) m,
       (SELECT DISTINCT phenomenon FROM channel_catalog
        WHERE layout = 'total' AND channel = 'pc') c
  WHERE m.value IS NOT NULL
),
bounds AS (SELECT sensor_id, min(ts) AS t0, max(ts) AS t1 FROM pc GROUP BY 1),
slots AS (
  SELECT sensor_id, unnest(generate_series(
           CASE WHEN date_trunc('hour', t0) = t0 THEN t0 ELSE date_trunc('hour', t0) + INTERVAL 1 HOUR END,
           date_trunc('hour', t1), INTERVAL 1 HOUR)) AS ts
  FROM bounds)
SELECT s.sensor_id, s.ts, p.value
FROM slots s ASOF JOIN pc p ON s.sensor_id = p.sensor_id AND s.ts <= p.ts
