-- The next day of every power series by the simple method with the smallest median error on its history.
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
slots AS (SELECT sensor_id, t1, unnest(generate_series(t0, t1 + INTERVAL 24 HOUR, INTERVAL 1 HOUR)) AS ts FROM bounds),
grid AS (
  SELECT s.sensor_id, s.ts, s.ts <= s.t1 AS on_grid, CASE WHEN s.ts <= s.t1 THEN p.value END AS value,
         p.ts > s.ts - INTERVAL 1 HOUR AS fresh
  FROM slots s ASOF JOIN pc p ON s.sensor_id = p.sensor_id AND s.ts >= p.ts
),
tried AS (
  SELECT *, lag(value, 168) OVER w AS ma, lag(value, 24) OVER w AS day,
         (lag(value, 168) OVER w + lag(value, 336) OVER w + lag(value, 504) OVER w + lag(value, 672) OVER w + lag(value, 840) OVER w) / 5 AS seasonal
  FROM grid WINDOW w AS (PARTITION BY sensor_id ORDER BY ts)
),
errors AS (
  SELECT sensor_id, count(*) FILTER (WHERE scored) AS n_scored, median(abs(ma - value)) FILTER (WHERE scored) AS e_ma,
         median(abs(seasonal - value)) FILTER (WHERE scored) AS e_seasonal, median(abs(day - value)) FILTER (WHERE scored) AS e_day
  FROM (SELECT *, on_grid AND fresh AND ma IS NOT NULL AND seasonal IS NOT NULL AND day IS NOT NULL AS scored FROM tried)
  GROUP BY 1
),
best AS (
  SELECT sensor_id, n_scored, least(e_ma, e_seasonal, e_day) AS error,
         CASE WHEN n_scored = 0 OR e_ma <= least(e_seasonal, e_day) THEN 'ma' WHEN e_seasonal <= e_day THEN 'seasonal_mean' ELSE 'day' END AS method
  FROM errors
)
SELECT sensor_id, ts AS target_ts, method, CASE method WHEN 'ma' THEN ma WHEN 'day' THEN day ELSE seasonal END AS value, error, n_scored
FROM tried JOIN best USING (sensor_id) WHERE NOT on_grid
