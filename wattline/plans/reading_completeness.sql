-- Per node and UTC day: rows, repeats, stamps, partial readings, nulls in
-- distinct records, and records that arrived after a reading 24 h newer.
WITH d AS (SELECT DISTINCT * FROM meter_readings),
rec AS (
  SELECT d.node_id, CAST(to_timestamp(d.stamp) AS DATE) AS day, d.seq, d.stamp,
         (f1 IS NULL)::INT + (i1 IS NULL)::INT + (i2 IS NULL)::INT + (i3 IS NULL)::INT
         + (i4 IS NULL)::INT + (pc IS NULL)::INT + (pg IS NULL)::INT + (qc IS NULL)::INT
         + (qg IS NULL)::INT + (v1 IS NULL)::INT + (v2 IS NULL)::INT + (v3 IS NULL)::INT AS nulls,
         d.seq > (SELECT max(o.seq) FROM d o
                  WHERE o.node_id = d.node_id AND o.stamp >= d.stamp + 86400) AS is_late
  FROM d
),
stamps AS (
  SELECT node_id, day, stamp, count(DISTINCT seq) AS seqs FROM rec GROUP BY ALL
),
per_day AS (
  SELECT node_id, day, count(DISTINCT stamp) AS n_stamps, sum(nulls) AS n_null,
         count(*) FILTER (WHERE is_late) AS n_late
  FROM rec GROUP BY ALL
),
raw AS (
  SELECT node_id, CAST(to_timestamp(stamp) AS DATE) AS day,
         count(*) AS n_rows, count(*) - count(DISTINCT seq) AS n_repeats
  FROM meter_readings GROUP BY ALL
)
SELECT raw.node_id, raw.day, n_rows, n_repeats, n_stamps,
       (SELECT count(*) FROM stamps s WHERE s.node_id = raw.node_id AND s.day = raw.day
          AND s.seqs > 1) AS n_partial,
       CAST(n_null AS BIGINT) AS n_null, n_late
FROM raw JOIN per_day USING (node_id, day)
