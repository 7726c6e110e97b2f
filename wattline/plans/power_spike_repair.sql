-- Power readings with their trailing median over seven days; spikes take the latest sound value.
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
flagged AS (
  SELECT *, median > 0 AND value > 10 * median AS spike
  FROM (SELECT *, median(value) OVER (PARTITION BY sensor_id ORDER BY ts
                                      RANGE BETWEEN INTERVAL 7 DAY PRECEDING AND CURRENT ROW) AS median FROM pc)
)
SELECT sensor_id, ts, value, median, spike,
       last_value(CASE WHEN NOT spike THEN value END IGNORE NULLS) OVER (
         PARTITION BY sensor_id ORDER BY ts ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS repaired
FROM flagged
