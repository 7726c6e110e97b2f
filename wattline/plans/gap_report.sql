-- Per power series: grid slots, filled slots, first filled slot and the
-- longest run of consecutive filled slots.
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
slots AS (SELECT sensor_id, unnest(generate_series(t0, t1, INTERVAL 1 HOUR)) AS ts FROM bounds),
grid AS (
  SELECT s.sensor_id, s.ts, CASE WHEN p.ts = s.ts THEN 1 ELSE 0 END AS flag
  FROM slots s ASOF JOIN pc p ON s.sensor_id = p.sensor_id AND s.ts >= p.ts),
numbered AS (
  SELECT *, row_number() OVER (PARTITION BY sensor_id ORDER BY ts)
          - row_number() OVER (PARTITION BY sensor_id, flag ORDER BY ts) AS grp
  FROM grid),
runs AS (
  SELECT sensor_id, max(n) AS longest FROM (
    SELECT sensor_id, grp, count(*) AS n FROM numbered WHERE flag = 0 GROUP BY ALL)
  GROUP BY 1)
SELECT g.sensor_id, count(*) AS n_slots, count(*) FILTER (WHERE flag = 0) AS n_filled,
       min(ts) FILTER (WHERE flag = 0) AS first_gap,
       CAST(coalesce(any_value(r.longest), 0) AS BIGINT) AS longest_gap_h
FROM grid g LEFT JOIN runs r USING (sensor_id)
GROUP BY g.sensor_id
