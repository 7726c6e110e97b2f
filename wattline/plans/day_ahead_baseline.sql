-- Week-ago forecasts of every power series from 60 days of history, for
-- each hour from 48 h before as_of to 24 h past the series' last reading.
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
a AS (SELECT max(ts) AS as_of FROM pc),
hist AS (SELECT pc.* FROM pc, a WHERE ts >= as_of - INTERVAL 60 DAY AND ts <= as_of),
bounds AS (SELECT sensor_id, min(ts) AS t0, max(ts) AS t1 FROM hist GROUP BY 1),
grid AS (SELECT sensor_id, unnest(generate_series(t0, t1, INTERVAL 1 HOUR)) AS ts FROM bounds),
gv AS (
  SELECT g.sensor_id, g.ts, h.value
  FROM grid g ASOF JOIN hist h ON g.sensor_id = h.sensor_id AND g.ts >= h.ts),
targets AS (
  SELECT sensor_id, unnest(generate_series(t0, t1 + INTERVAL 24 HOUR, INTERVAL 1 HOUR)) AS ts
  FROM bounds)
SELECT t.sensor_id, 'ma' AS method, a.as_of AS issued_at, t.ts AS target_ts, gv.value
FROM targets t CROSS JOIN a
LEFT JOIN gv ON gv.sensor_id = t.sensor_id AND gv.ts = t.ts - INTERVAL 168 HOUR
WHERE t.ts >= a.as_of - INTERVAL 48 HOUR
