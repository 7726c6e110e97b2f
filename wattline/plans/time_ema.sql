-- Previous-point EMA (tau 60 s, no warm-up) of voltage samples per node, by recursion.
WITH RECURSIVE parsed AS (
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
s AS (
  SELECT node_id, event_ts, psp_v, row_number() OVER (PARTITION BY node_id ORDER BY event_ts) AS rn
  FROM (
    SELECT *, row_number() OVER (PARTITION BY node_id, event_ts ORDER BY msg_id) AS first
    FROM parsed WHERE psp_v IS NOT NULL)
  WHERE first = 1
), r AS (
  SELECT node_id, rn, event_ts, psp_v, psp_v AS ema FROM s WHERE rn = 1
  UNION ALL
  SELECT s.node_id, s.rn, s.event_ts, s.psp_v,
         exp(-(epoch_us(s.event_ts) - epoch_us(r.event_ts)) / 60000000.0) * r.ema
         + (1 - exp(-(epoch_us(s.event_ts) - epoch_us(r.event_ts)) / 60000000.0)) * r.psp_v
  FROM r JOIN s ON s.node_id = r.node_id AND s.rn = r.rn + 1
)
SELECT node_id, event_ts, psp_v, ema FROM r
