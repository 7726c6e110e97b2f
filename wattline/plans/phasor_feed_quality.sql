-- Per phasor node: messages, invalid, redelivered, late and lost reports.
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
firsts AS (
  SELECT node_id, event_ts, count(*) AS copies, arg_min(received_at, msg_id) AS received_at
  FROM parsed GROUP BY node_id, event_ts
),
gaps AS (
  SELECT node_id,
         epoch_us(event_ts) - lag(epoch_us(event_ts)) OVER (PARTITION BY node_id ORDER BY event_ts) AS g
  FROM firsts
),
lost AS (
  SELECT node_id, CAST(coalesce(sum(CASE WHEN g < 1000000 THEN round(g / 20000) - 1 ELSE 0 END), 0) AS BIGINT) AS n_lost
  FROM gaps GROUP BY node_id
),
ev AS (
  SELECT node_id, CAST(sum(copies) - count(*) AS BIGINT) AS n_redelivered,
         count(*) FILTER (WHERE epoch_us(received_at) - epoch_us(event_ts) > 10000000) AS n_late
  FROM firsts GROUP BY node_id
),
msgs AS (
  SELECT regexp_replace(topic, '^spm/', '') AS node_id, count(*) AS n_messages,
         count(*) FILTER (WHERE msg_id NOT IN (SELECT msg_id FROM parsed)) AS n_invalid
  FROM phasor_messages GROUP BY 1
)
SELECT m.node_id, n_messages, n_invalid, coalesce(n_redelivered, 0) AS n_redelivered,
       coalesce(n_late, 0) AS n_late, coalesce(n_lost, 0) AS n_lost
FROM msgs m LEFT JOIN ev USING (node_id) LEFT JOIN lost USING (node_id)
