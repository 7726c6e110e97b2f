-- Latest weight snapshot per node and preset, with a validity flag.
SELECT node_id, preset, saved_at, rows_seen, weights,
       coalesce(len(weights) = CASE preset WHEN '5s' THEN 12 WHEN '1min' THEN 16
                                           WHEN '5min' THEN 16 WHEN '15min' THEN 17 END
                AND list_bool_and(list_transform(weights, lambda v: v IS NOT NULL AND NOT isnan(v))), false) AS valid,
       n_snapshots
FROM (
  SELECT *, row_number() OVER (PARTITION BY node_id, preset ORDER BY saved_at DESC, rows_seen DESC) AS rn,
         count(*) OVER (PARTITION BY node_id, preset) AS n_snapshots
  FROM model_weights)
WHERE rn = 1
