-- Hourly mean and peak consumed power per (lower-cased) street.
WITH reg AS (
  SELECT node_id, first(street ORDER BY e, n, street NULLS FIRST) AS street
  FROM (
    SELECT CASE WHEN length(node_id) < 9 THEN lpad(node_id, 9, '0') ELSE node_id END AS node_id,
           TRY_CAST(replace(xpos, ',', '.') AS DOUBLE) AS e,
           TRY_CAST(replace(ypos, ',', '.') AS DOUBLE) AS n,
           nullif(trim(street), '') AS street
    FROM meter_sites WHERE node_id <> '0')
  WHERE e IS NOT NULL AND n IS NOT NULL
  GROUP BY node_id
), merged AS (
  SELECT node_id, stamp,
         coalesce(arg_min(pc, seq) FILTER (WHERE pc IS NOT NULL AND pc <> 0),
                  CASE WHEN bool_or(pc = 0) THEN 0.0 END) AS pc
  FROM meter_readings GROUP BY node_id, stamp
)
SELECT lower(trim(reg.street)) AS street,
       date_trunc('hour', to_timestamp(stamp)) AS hour,
       count(DISTINCT m.node_id) AS n_nodes, count(*) AS n_readings,
       avg(pc) AS mean_pc, max(pc) AS max_pc
FROM merged m LEFT JOIN reg ON m.node_id = reg.node_id
WHERE pc IS NOT NULL
GROUP BY 1, 2
