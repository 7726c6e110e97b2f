-- Energy per feed, meter and day: a reading holds until the next one, for an hour at most.
WITH total AS (
  SELECT node_id, stamp,
         coalesce(arg_min(pc, seq) FILTER (WHERE pc <> 0), CASE WHEN bool_or(pc = 0) THEN 0.0 END) AS pc,
         coalesce(arg_min(pg, seq) FILTER (WHERE pg <> 0), CASE WHEN bool_or(pg = 0) THEN 0.0 END) AS pg
  FROM meter_readings GROUP BY ALL
),
phases AS (
  SELECT node_id, stamp, channel, coalesce(arg_min(v, seq) FILTER (WHERE v <> 0), CASE WHEN bool_or(v = 0) THEN 0.0 END) AS v
  FROM (SELECT seq, node_id, stamp, unnest(['pc1', 'pc2', 'pc3', 'pg1', 'pg2', 'pg3']) AS channel,
               unnest([pc1, pc2, pc3, pg1, pg2, pg3]) AS v FROM phase_readings)
  GROUP BY ALL
),
power AS (
  SELECT 'total' AS feed, node_id, stamp, 'pc' AS channel, pc AS kw FROM total
  UNION ALL SELECT 'total', node_id, stamp, 'pg', pg FROM total
  UNION ALL SELECT 'phase', node_id, stamp, channel[:2], CASE WHEN count(v) = 3 THEN sum(v) END FROM phases GROUP BY ALL
),
held AS (
  SELECT *, least(coalesce(lead(stamp) OVER (PARTITION BY feed, node_id, channel ORDER BY stamp), stamp + 3600), stamp + 3600) AS till
  FROM power WHERE kw IS NOT NULL AND stamp IS NOT NULL
),
pieces AS (
  SELECT feed, node_id, channel, kw, stamp // 86400 AS d, least(till, (stamp // 86400 + 1) * 86400) - stamp AS s FROM held
  UNION ALL
  SELECT feed, node_id, channel, kw, stamp // 86400 + 1, till - (stamp // 86400 + 1) * 86400 FROM held
)
SELECT feed, node_id, DATE '1970-01-01' + d::INT AS day,
       sum(kw * s / 3600) FILTER (WHERE channel = 'pc') AS consumed_kwh,
       sum(kw * s / 3600) FILTER (WHERE channel = 'pg') AS generated_kwh,
       coalesce(sum(s / 3600) FILTER (WHERE channel = 'pc'), 0) AS covered_h
FROM pieces WHERE s > 0 GROUP BY ALL
