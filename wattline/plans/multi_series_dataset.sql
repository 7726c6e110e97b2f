-- Day-ahead training matrix of every power sensor, with the mean weather of all places a day ahead.
WITH pc AS (
  SELECT m.node_id || '-' || replace(c.phenomenon, ' ', '-') || '-pc' AS sensor_id, to_timestamp(m.stamp) AS ts, m.value
  FROM (SELECT node_id, stamp, coalesce(arg_min(pc, seq) FILTER (WHERE pc IS NOT NULL AND pc <> 0),
                                        CASE WHEN bool_or(pc = 0) THEN 0.0 END) AS value
        FROM meter_readings GROUP BY node_id, stamp) m,
       (SELECT DISTINCT phenomenon FROM channel_catalog WHERE layout = 'total' AND channel = 'pc') c
  WHERE m.value IS NOT NULL
), bounds AS (SELECT sensor_id, min(ts) AS t0, max(ts) AS t1 FROM pc GROUP BY sensor_id),
slots AS (SELECT sensor_id, t0, unnest(generate_series(t0, t1, INTERVAL 1 HOUR)) AS ts FROM bounds),
grid AS (SELECT s.sensor_id, s.t0, s.ts, o.value FROM slots s ASOF JOIN pc o ON s.sensor_id = o.sensor_id AND s.ts >= o.ts),
rows AS (SELECT * FROM grid WHERE ts >= t0 + INTERVAL 168 HOUR),
aggs AS (
  SELECT g.sensor_id, g.ts,
         avg(r.value) FILTER (WHERE r.ts >= g.ts - INTERVAL 1 HOUR) AS ma1h,
         avg(r.value) FILTER (WHERE r.ts >= g.ts - INTERVAL 6 HOUR) AS ma6h,
         avg(r.value) FILTER (WHERE r.ts >= g.ts - INTERVAL 1 DAY) AS ma1d,
         avg(r.value) FILTER (WHERE r.ts >= g.ts - INTERVAL 7 DAY) AS ma1w,
         avg(r.value) AS ma1m,
         min(r.value) FILTER (WHERE r.ts >= g.ts - INTERVAL 1 DAY) AS min1d,
         min(r.value) FILTER (WHERE r.ts >= g.ts - INTERVAL 7 DAY) AS min1w,
         max(r.value) FILTER (WHERE r.ts >= g.ts - INTERVAL 1 DAY) AS max1d,
         max(r.value) FILTER (WHERE r.ts >= g.ts - INTERVAL 7 DAY) AS max1w,
         count(*) FILTER (WHERE r.ts >= g.ts - INTERVAL 6 HOUR) AS n6h,
         count(*) FILTER (WHERE r.ts >= g.ts - INTERVAL 1 DAY) AS n1d,
         count(*) FILTER (WHERE r.ts >= g.ts - INTERVAL 7 DAY) AS n1w,
         var_samp(r.value) FILTER (WHERE r.ts >= g.ts - INTERVAL 6 HOUR) AS s6h,
         var_samp(r.value) FILTER (WHERE r.ts >= g.ts - INTERVAL 1 DAY) AS s1d,
         var_samp(r.value) FILTER (WHERE r.ts >= g.ts - INTERVAL 7 DAY) AS s1w
  FROM rows g LEFT JOIN pc r ON r.sensor_id = g.sensor_id AND r.ts BETWEEN g.ts - INTERVAL 30 DAY AND g.ts
  GROUP BY g.sensor_id, g.ts
), weather AS (
  SELECT ts, avg(temperature) AS temperature24, avg(humidity) AS humidity24, avg(cloud_cover) AS cloud24
  FROM weather_hourly_context GROUP BY ts
)
SELECT g.sensor_id, g.ts, l.value AS label, g.value AS v0, a.value AS v24, b.value AS v48, c.value AS v168,
       ma1h, ma6h, ma1d, ma1w, ma1m, min1d, min1w, max1d, max1w,
       CASE WHEN n6h = 1 THEN 0.0 ELSE s6h END AS var6h, CASE WHEN n1d = 1 THEN 0.0 ELSE s1d END AS var1d,
       CASE WHEN n1w = 1 THEN 0.0 ELSE s1w END AS var1w,
       CAST(isodow(g.ts + INTERVAL 24 HOUR) - 1 AS INT) AS dow24,
       CAST(CAST(g.ts + INTERVAL 24 HOUR AS DATE) IN (SELECT day FROM holiday_dates) AS INT) AS hol24,
       CAST(hour(g.ts) AS INT) AS hour, temperature24, humidity24, cloud24
FROM rows g JOIN aggs USING (sensor_id, ts)
LEFT JOIN grid l ON l.sensor_id = g.sensor_id AND l.ts = g.ts + INTERVAL 24 HOUR
LEFT JOIN grid a ON a.sensor_id = g.sensor_id AND a.ts = g.ts - INTERVAL 24 HOUR
LEFT JOIN grid b ON b.sensor_id = g.sensor_id AND b.ts = g.ts - INTERVAL 48 HOUR
LEFT JOIN grid c ON c.sensor_id = g.sensor_id AND c.ts = g.ts - INTERVAL 168 HOUR
LEFT JOIN weather w ON w.ts = date_trunc('hour', g.ts + INTERVAL 24 HOUR)
