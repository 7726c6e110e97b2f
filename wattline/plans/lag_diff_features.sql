-- The 1 s mean voltage of the decimated samples, its value k = 0 samples back
-- and the difference (50 samples back) minus (now), in event-time order.
WITH a AS (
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
s AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY node_id ORDER BY msg_id) - 1 AS pos FROM parsed)
  WHERE pos % 50 = 0 AND psp_v IS NOT NULL
)
SELECT a.node_id, a.event_ts, a.msg_id,
       avg(b.psp_v) FILTER (WHERE b.event_ts >= a.event_ts - INTERVAL 1 SECOND) AS mean_psp_v_1s,
       avg(b.psp_v) FILTER (WHERE b.event_ts >= a.event_ts - INTERVAL 5 SECOND) AS mean_psp_v_5s,
       avg(b.psp_v) AS mean_psp_v_60s,
       coalesce(var_samp(b.psp_v) FILTER (WHERE b.event_ts >= a.event_ts - INTERVAL 5 SECOND), 0.0) AS var_psp_v_5s,
       coalesce(var_samp(b.psp_v), 0.0) AS var_psp_v_60s,
       CASE WHEN count(b.f1) FILTER (WHERE b.event_ts >= a.event_ts - INTERVAL 5 SECOND) = 1 THEN 0.0
            ELSE var_samp(b.f1) FILTER (WHERE b.event_ts >= a.event_ts - INTERVAL 5 SECOND) END AS var_f1_5s,
       CASE WHEN count(b.f1) = 1 THEN 0.0 ELSE var_samp(b.f1) END AS var_f1_60s,
       min(b.psp_v) FILTER (WHERE b.event_ts >= a.event_ts - INTERVAL 5 SECOND) AS min_psp_v_5s,
       max(b.psp_v) FILTER (WHERE b.event_ts >= a.event_ts - INTERVAL 5 SECOND) AS max_psp_v_5s,
       min(b.psp_v) AS min_psp_v_60s, max(b.psp_v) AS max_psp_v_60s
FROM s a JOIN s b ON a.node_id = b.node_id
  AND b.event_ts BETWEEN a.event_ts - INTERVAL 60 SECOND AND a.event_ts
GROUP BY a.node_id, a.event_ts, a.msg_id
)
SELECT node_id, event_ts, mean_psp_v_1s AS x, mean_psp_v_1s AS lag_k,
       lag(mean_psp_v_1s, 50) OVER (PARTITION BY node_id ORDER BY event_ts, msg_id) - mean_psp_v_1s AS diff
FROM a
