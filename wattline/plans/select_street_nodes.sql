-- Merged (pc, v1) readings of the nodes on the street whose nodes sent the most readings.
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
), busiest AS (
  SELECT lower(trim(street)) AS s
  FROM reg JOIN (SELECT node_id, count(*) AS n FROM meter_readings GROUP BY 1) c USING (node_id)
  WHERE street IS NOT NULL
  GROUP BY 1 ORDER BY sum(n) DESC, 1 LIMIT 1
)
SELECT node_id, stamp,
       coalesce(arg_min(pc, seq) FILTER (WHERE pc IS NOT NULL AND pc <> 0), CASE WHEN bool_or(pc = 0) THEN 0.0 END) AS pc,
       coalesce(arg_min(v1, seq) FILTER (WHERE v1 IS NOT NULL AND v1 <> 0), CASE WHEN bool_or(v1 = 0) THEN 0.0 END) AS v1
FROM meter_readings
WHERE node_id IN (SELECT node_id FROM reg, busiest WHERE lower(trim(street)) = busiest.s)
GROUP BY node_id, stamp
