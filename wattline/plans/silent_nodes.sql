-- Registered nodes without a reading in the 24 h before the newest stamp.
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
), as_of AS (SELECT max(stamp) AS a FROM meter_readings),
last AS (
  SELECT node_id, max(stamp) AS last_s FROM meter_readings, as_of
  WHERE stamp <= a GROUP BY node_id
)
SELECT reg.node_id, reg.street, to_timestamp(last_s) AS last_seen,
       CAST(a - last_s AS BIGINT) AS silent_for_s
FROM reg LEFT JOIN last USING (node_id), as_of
WHERE last_s IS NULL OR last_s < a - 86400
