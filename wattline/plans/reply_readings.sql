-- Wide readings in the meter service's replies, numbered by reply and position in it.
WITH bodies AS (
  SELECT reply_id, CASE WHEN json_valid(body) THEN CASE
           WHEN json_type(body) = 'ARRAY' THEN body::JSON
           WHEN json_type(body) = 'OBJECT' AND json_type(body, '$.error') IS NULL
                AND json_type(body, '$.query_result') = 'ARRAY' THEN json_extract(body, '$.query_result') END END AS records
  FROM meter_replies
), r AS (
  SELECT reply_id, unnest(range(json_array_length(records)::BIGINT)) AS pos, unnest(json_extract(records, '$[*]')) AS r
  FROM bodies WHERE json_array_length(records) > 0
), c AS (
  SELECT reply_id::HUGEINT * 16777216 + pos AS seq, r, json_extract_string(r, '$.node_id') AS node_id,
         TRY_CAST(json_extract_string(r, '$.stamp') AS BIGINT) AS stamp
  FROM r WHERE json_type(r) = 'OBJECT' AND json_type(r, '$.node_id') = 'VARCHAR'
           AND json_type(r, '$.stamp') IN ('BIGINT', 'UBIGINT')
), long AS (
  SELECT seq, node_id, stamp, channel,
         CASE WHEN json_type(r, '$.' || channel) IN ('BIGINT', 'UBIGINT', 'HUGEINT', 'DOUBLE')
              THEN CAST(json_extract_string(r, '$.' || channel) AS DOUBLE) END AS value
  FROM c, (VALUES ('f1'), ('i1'), ('i2'), ('i3'), ('i4'), ('pc'), ('pg'), ('qc'), ('qg'), ('v1'), ('v2'), ('v3')) v(channel)
)
PIVOT long ON channel IN ('f1', 'i1', 'i2', 'i3', 'i4', 'pc', 'pg', 'qc', 'qg', 'v1', 'v2', 'v3')
USING any_value(value) GROUP BY seq, node_id, stamp
