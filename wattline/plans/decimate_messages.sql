-- Every 50th valid message per node in msg_id order.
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
)
SELECT msg_id, node_id, pos, event_ts, psp_v, f1 FROM (
  SELECT *, row_number() OVER (PARTITION BY node_id ORDER BY msg_id) - 1 AS pos FROM parsed)
WHERE pos % 50 = 0
