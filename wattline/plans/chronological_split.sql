-- Train (first round-half-even 75 %), score (last 25) and test parts of the
-- day-ahead matrix of the power sensor with most readings.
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
chosen AS (
  SELECT sensor_id FROM pc GROUP BY 1 ORDER BY count(*) DESC, sensor_id LIMIT 1
), one AS (SELECT * FROM pc WHERE sensor_id = (SELECT sensor_id FROM chosen)),
bounds AS (SELECT min(ts) AS t0, max(ts) AS t1 FROM one),
grid AS (
  SELECT s.ts, o.value,
         CAST(round((epoch(s.ts) - epoch((SELECT t0 FROM bounds))) / 3600) AS BIGINT) AS k
  FROM (SELECT unnest(generate_series(t0, t1, INTERVAL 1 HOUR)) AS ts FROM bounds) s
  ASOF JOIN one o ON s.ts >= o.ts
), aggs AS (
  SELECT g.ts,
         avg(r.value) FILTER (WHERE r.ts >= g.ts - INTERVAL 1 HOUR) AS ma1h,
         avg(r.value) FILTER (WHERE r.ts >= g.ts - INTERVAL 6 HOUR) AS ma6h,
         avg(r.value) FILTER (WHERE r.ts >= g.ts - INTERVAL 1 DAY) AS ma1d,
         avg(r.value) FILTER (WHERE r.ts >= g.ts - INTERVAL 7 DAY) AS ma1w,
         avg(r.value) FILTER (WHERE r.ts >= g.ts - INTERVAL 30 DAY) AS ma1m,
         min(r.value) FILTER (WHERE r.ts >= g.ts - INTERVAL 1 DAY) AS min1d,
         min(r.value) FILTER (WHERE r.ts >= g.ts - INTERVAL 7 DAY) AS min1w,
         max(r.value) FILTER (WHERE r.ts >= g.ts - INTERVAL 1 DAY) AS max1d,
         max(r.value) FILTER (WHERE r.ts >= g.ts - INTERVAL 7 DAY) AS max1w,
         CASE WHEN count(r.value) FILTER (WHERE r.ts >= g.ts - INTERVAL 6 HOUR) = 1 THEN 0.0 ELSE var_samp(r.value) FILTER (WHERE r.ts >= g.ts - INTERVAL 6 HOUR) END AS var6h,
         CASE WHEN count(r.value) FILTER (WHERE r.ts >= g.ts - INTERVAL 1 DAY) = 1 THEN 0.0 ELSE var_samp(r.value) FILTER (WHERE r.ts >= g.ts - INTERVAL 1 DAY) END AS var1d,
         CASE WHEN count(r.value) FILTER (WHERE r.ts >= g.ts - INTERVAL 7 DAY) = 1 THEN 0.0 ELSE var_samp(r.value) FILTER (WHERE r.ts >= g.ts - INTERVAL 7 DAY) END AS var1w
  FROM grid g JOIN one r ON r.ts BETWEEN g.ts - INTERVAL 30 DAY AND g.ts
  GROUP BY g.ts
), h AS (SELECT DISTINCT day FROM holiday_dates),
matrix AS (
  SELECT g.ts, l.value AS label, g.value AS v0, g24.value AS v24, g48.value AS v48, g168.value AS v168,
         aggs.* EXCLUDE (ts),
         CAST(isodow(g.ts + INTERVAL 24 HOUR) - 1 AS INT) AS dow24,
         CAST(CAST(g.ts + INTERVAL 24 HOUR AS DATE) IN (SELECT day FROM h) AS INT) AS hol24,
         CAST(hour(g.ts) AS INT) AS hour
  FROM grid g
  LEFT JOIN grid l ON l.ts = g.ts + INTERVAL 24 HOUR
  LEFT JOIN grid g24 ON g24.ts = g.ts - INTERVAL 24 HOUR
  LEFT JOIN grid g48 ON g48.ts = g.ts - INTERVAL 48 HOUR
  LEFT JOIN grid g168 ON g168.ts = g.ts - INTERVAL 168 HOUR
  JOIN aggs ON aggs.ts = g.ts
  WHERE g.k >= 168
)
SELECT ts, CASE WHEN i <= round_even(n * 0.75, 0) THEN 'train' WHEN i > n - 25 THEN 'score' ELSE 'test' END AS part
FROM (SELECT ts, row_number() OVER (ORDER BY ts) AS i, count(*) OVER () AS n FROM matrix)
