-- Every silence of more than 24 hours of a node that ever sent a reading.
WITH s AS (SELECT DISTINCT node_id, stamp FROM meter_readings),
n AS (SELECT node_id, stamp, lead(stamp) OVER (PARTITION BY node_id ORDER BY stamp) AS later FROM s)
SELECT node_id, to_timestamp(stamp) AS last_seen, to_timestamp(stamp + 86400) AS alert_at, to_timestamp(later) AS resumed_at
FROM n WHERE coalesce(later, (SELECT max(stamp) FROM s)) - stamp > 86400
