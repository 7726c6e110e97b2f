-- One merged row per (node_id, stamp): per channel the non-zero value of the
-- earliest record, else 0.0 when some record holds 0.0, else null.
SELECT node_id, stamp, count(DISTINCT seq) AS n_parts, min(seq) AS first_seq,
  coalesce(arg_min(f1, seq) FILTER (WHERE f1 IS NOT NULL AND f1 <> 0),
           CASE WHEN bool_or(f1 = 0) THEN 0.0 END) AS f1,
  coalesce(arg_min(i1, seq) FILTER (WHERE i1 IS NOT NULL AND i1 <> 0),
           CASE WHEN bool_or(i1 = 0) THEN 0.0 END) AS i1,
  coalesce(arg_min(i2, seq) FILTER (WHERE i2 IS NOT NULL AND i2 <> 0),
           CASE WHEN bool_or(i2 = 0) THEN 0.0 END) AS i2,
  coalesce(arg_min(i3, seq) FILTER (WHERE i3 IS NOT NULL AND i3 <> 0),
           CASE WHEN bool_or(i3 = 0) THEN 0.0 END) AS i3,
  coalesce(arg_min(i4, seq) FILTER (WHERE i4 IS NOT NULL AND i4 <> 0),
           CASE WHEN bool_or(i4 = 0) THEN 0.0 END) AS i4,
  coalesce(arg_min(pc, seq) FILTER (WHERE pc IS NOT NULL AND pc <> 0),
           CASE WHEN bool_or(pc = 0) THEN 0.0 END) AS pc,
  coalesce(arg_min(pg, seq) FILTER (WHERE pg IS NOT NULL AND pg <> 0),
           CASE WHEN bool_or(pg = 0) THEN 0.0 END) AS pg,
  coalesce(arg_min(qc, seq) FILTER (WHERE qc IS NOT NULL AND qc <> 0),
           CASE WHEN bool_or(qc = 0) THEN 0.0 END) AS qc,
  coalesce(arg_min(qg, seq) FILTER (WHERE qg IS NOT NULL AND qg <> 0),
           CASE WHEN bool_or(qg = 0) THEN 0.0 END) AS qg,
  coalesce(arg_min(v1, seq) FILTER (WHERE v1 IS NOT NULL AND v1 <> 0),
           CASE WHEN bool_or(v1 = 0) THEN 0.0 END) AS v1,
  coalesce(arg_min(v2, seq) FILTER (WHERE v2 IS NOT NULL AND v2 <> 0),
           CASE WHEN bool_or(v2 = 0) THEN 0.0 END) AS v2,
  coalesce(arg_min(v3, seq) FILTER (WHERE v3 IS NOT NULL AND v3 <> 0),
           CASE WHEN bool_or(v3 = 0) THEN 0.0 END) AS v3
FROM meter_readings
GROUP BY node_id, stamp
