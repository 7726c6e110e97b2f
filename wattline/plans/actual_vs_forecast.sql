-- Actuals and latest forecasts per method over the last 7 days before as_of.
WITH m AS (
  SELECT node_id, stamp,
         coalesce(arg_min(pc, seq) FILTER (WHERE pc IS NOT NULL AND pc <> 0), CASE WHEN bool_or(pc = 0) THEN 0.0 END) AS pc,
         coalesce(arg_min(f1, seq) FILTER (WHERE f1 IS NOT NULL AND f1 <> 0), CASE WHEN bool_or(f1 = 0) THEN 0.0 END) AS f1,
         coalesce(arg_min(i1, seq) FILTER (WHERE i1 IS NOT NULL AND i1 <> 0), CASE WHEN bool_or(i1 = 0) THEN 0.0 END) AS i1,
         coalesce(arg_min(i2, seq) FILTER (WHERE i2 IS NOT NULL AND i2 <> 0), CASE WHEN bool_or(i2 = 0) THEN 0.0 END) AS i2,
         coalesce(arg_min(i3, seq) FILTER (WHERE i3 IS NOT NULL AND i3 <> 0), CASE WHEN bool_or(i3 = 0) THEN 0.0 END) AS i3,
         coalesce(arg_min(i4, seq) FILTER (WHERE i4 IS NOT NULL AND i4 <> 0), CASE WHEN bool_or(i4 = 0) THEN 0.0 END) AS i4,
         coalesce(arg_min(pg, seq) FILTER (WHERE pg IS NOT NULL AND pg <> 0), CASE WHEN bool_or(pg = 0) THEN 0.0 END) AS pg,
         coalesce(arg_min(qc, seq) FILTER (WHERE qc IS NOT NULL AND qc <> 0), CASE WHEN bool_or(qc = 0) THEN 0.0 END) AS qc,
         coalesce(arg_min(qg, seq) FILTER (WHERE qg IS NOT NULL AND qg <> 0), CASE WHEN bool_or(qg = 0) THEN 0.0 END) AS qg,
         coalesce(arg_min(v1, seq) FILTER (WHERE v1 IS NOT NULL AND v1 <> 0), CASE WHEN bool_or(v1 = 0) THEN 0.0 END) AS v1,
         coalesce(arg_min(v2, seq) FILTER (WHERE v2 IS NOT NULL AND v2 <> 0), CASE WHEN bool_or(v2 = 0) THEN 0.0 END) AS v2,
         coalesce(arg_min(v3, seq) FILTER (WHERE v3 IS NOT NULL AND v3 <> 0), CASE WHEN bool_or(v3 = 0) THEN 0.0 END) AS v3
  FROM meter_readings GROUP BY node_id, stamp
), long AS (
  UNPIVOT m ON f1, i1, i2, i3, i4, pc, pg, qc, qg, v1, v2, v3 INTO NAME channel VALUE value
), actual AS (
  SELECT l.node_id || '-' || replace(c.phenomenon, ' ', '-') || '-' || l.channel AS sensor_id,
         to_timestamp(stamp) AS ts, value
  FROM long l JOIN (SELECT DISTINCT channel, phenomenon FROM channel_catalog WHERE layout = 'total') c
    USING (channel)
  WHERE value IS NOT NULL
), latest AS (
  SELECT sensor_id, method, target_ts, value FROM (
    SELECT *, row_number() OVER (
             PARTITION BY sensor_id, method, target_ts
             ORDER BY issued_at DESC, value IS NOT NULL DESC, value DESC) AS rn
    FROM forecast_history)
  WHERE rn = 1
), bounds AS (SELECT max(target_ts) AS hi, max(target_ts) - INTERVAL 7 DAY AS lo FROM forecast_history),
fc AS (
  SELECT sensor_id, target_ts AS ts,
         any_value(value) FILTER (WHERE method = 'ma') AS ma,
         any_value(value) FILTER (WHERE method = 'lr') AS lr
  FROM latest, bounds WHERE target_ts > lo AND target_ts <= hi
  GROUP BY 1, 2
), act AS (
  SELECT a.sensor_id, a.ts, a.value AS actual FROM actual a, bounds
  WHERE a.ts > lo AND a.ts <= hi
    AND a.sensor_id IN (SELECT sensor_id FROM forecast_history)
)
SELECT coalesce(act.sensor_id, fc.sensor_id) AS sensor_id, coalesce(act.ts, fc.ts) AS ts,
       act.actual, fc.ma, fc.lr
FROM act FULL OUTER JOIN fc ON act.sensor_id = fc.sensor_id AND act.ts = fc.ts
