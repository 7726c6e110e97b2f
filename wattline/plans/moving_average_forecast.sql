-- Trailing mean of decimated voltage samples, stamped one horizon ahead, four presets.
WITH parsed AS (
  SELECT msg_id, regexp_replace(topic, '^spm/', '') AS node_id,
         make_timestamp(315964800000000 + CAST(payload->>'$.week_id' AS BIGINT) * 604800000000
           + CAST(payload->>'$.sec_id' AS BIGINT) * 1000000 + CAST(payload->>'$.report_n' AS BIGINT) * 20000) AS event_ts,
         received_at,
         TRY_CAST(payload->>'$.v1' AS DOUBLE) AS v1,
         TRY_CAST(payload->>'$.v2' AS DOUBLE) AS v2,
         TRY_CAST(payload->>'$.v3' AS DOUBLE) AS v3,
         TRY_CAST(payload->>'$.psp_v' AS DOUBLE) AS psp_v,
         TRY_CAST(payload->>'$.th1' AS DOUBLE) AS th1,
         TRY_CAST(payload->>'$.th2' AS DOUBLE) AS th2,
         TRY_CAST(payload->>'$.th3' AS DOUBLE) AS th3,
         TRY_CAST(payload->>'$.psp_th' AS DOUBLE) AS psp_th,
         TRY_CAST(payload->>'$.f1' AS DOUBLE) AS f1,
         TRY_CAST(payload->>'$.f2' AS DOUBLE) AS f2,
         TRY_CAST(payload->>'$.f3' AS DOUBLE) AS f3,
         TRY_CAST(payload->>'$.f4' AS DOUBLE) AS f4
  FROM phasor_messages
  WHERE json_valid(payload) AND json_type(payload) = 'OBJECT'
    AND json_type(payload, '$.week_id') IN ('UBIGINT', 'BIGINT')
    AND json_type(payload, '$.sec_id') IN ('UBIGINT', 'BIGINT')
    AND json_type(payload, '$.report_n') IN ('UBIGINT', 'BIGINT')
),
numbered AS (
  SELECT *, row_number() OVER (PARTITION BY node_id ORDER BY msg_id) - 1 AS pos FROM parsed
), dec AS (
  SELECT 1 AS unit, * FROM numbered WHERE psp_v IS NOT NULL
  UNION ALL
  SELECT 50 AS unit, * FROM numbered WHERE pos % 50 = 0 AND psp_v IS NOT NULL
), ma AS (
  SELECT a.node_id, '5s' AS preset, a.event_ts AS issued_ts,
         a.event_ts + INTERVAL 5000 MILLISECOND AS target_ts, avg(b.psp_v) AS value
  FROM (SELECT *, row_number() OVER (PARTITION BY node_id ORDER BY msg_id) - 1 AS k
        FROM dec WHERE unit = 1) a
  JOIN dec b ON b.unit = 1 AND b.node_id = a.node_id
    AND b.event_ts BETWEEN a.event_ts - INTERVAL 5 SECOND AND a.event_ts
  WHERE a.k % 50 = 0
  GROUP BY a.node_id, a.msg_id, a.event_ts
  UNION ALL
  SELECT a.node_id, '1min' AS preset, a.event_ts AS issued_ts,
         a.event_ts + INTERVAL 60000 MILLISECOND AS target_ts, avg(b.psp_v) AS value
  FROM (SELECT *, row_number() OVER (PARTITION BY node_id ORDER BY msg_id) - 1 AS k
        FROM dec WHERE unit = 50) a
  JOIN dec b ON b.unit = 50 AND b.node_id = a.node_id
    AND b.event_ts BETWEEN a.event_ts - INTERVAL 60 SECOND AND a.event_ts
  WHERE a.k % 10 = 0
  GROUP BY a.node_id, a.msg_id, a.event_ts
  UNION ALL
  SELECT a.node_id, '5min' AS preset, a.event_ts AS issued_ts,
         a.event_ts + INTERVAL 300000 MILLISECOND AS target_ts, avg(b.psp_v) AS value
  FROM (SELECT *, row_number() OVER (PARTITION BY node_id ORDER BY msg_id) - 1 AS k
        FROM dec WHERE unit = 50) a
  JOIN dec b ON b.unit = 50 AND b.node_id = a.node_id
    AND b.event_ts BETWEEN a.event_ts - INTERVAL 300 SECOND AND a.event_ts
  WHERE a.k % 10 = 0
  GROUP BY a.node_id, a.msg_id, a.event_ts
  UNION ALL
  SELECT a.node_id, '15min' AS preset, a.event_ts AS issued_ts,
         a.event_ts + INTERVAL 900000 MILLISECOND AS target_ts, avg(b.psp_v) AS value
  FROM (SELECT *, row_number() OVER (PARTITION BY node_id ORDER BY msg_id) - 1 AS k
        FROM dec WHERE unit = 50) a
  JOIN dec b ON b.unit = 50 AND b.node_id = a.node_id
    AND b.event_ts BETWEEN a.event_ts - INTERVAL 900 SECOND AND a.event_ts
  WHERE a.k % 10 = 0
  GROUP BY a.node_id, a.msg_id, a.event_ts
)
SELECT * FROM ma
