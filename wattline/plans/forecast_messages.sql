-- One outbound message per stored forecast (last write per target), with the
-- node read from the right of the sensor name.
WITH latest AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY sensor_id, method, target_ts
                                 ORDER BY issued_at DESC, value IS NOT NULL DESC, value DESC) AS rn
    FROM forecast_history)
  WHERE rn = 1
), typed AS (
  SELECT l.*, regexp_extract(l.sensor_id, '-([^-]*)$', 1) AS channel
  FROM latest l
), named AS (
  SELECT t.*, '-' || replace(c.phenomenon, ' ', '-') || '-' || t.channel AS suffix
  FROM typed t LEFT JOIN (SELECT DISTINCT channel, phenomenon FROM channel_catalog WHERE layout = 'total') c
    USING (channel)
), shaped AS (
  SELECT sensor_id, method,
         CASE WHEN ends_with(sensor_id, suffix) THEN left(sensor_id, length(sensor_id) - length(suffix)) END AS node_id,
         channel, value, CAST(floor(epoch(issued_at)) AS BIGINT) AS stampm,
         CAST(floor(epoch(target_ts)) AS BIGINT) AS stampf, 1 AS model_id
  FROM named
)
SELECT *, '{' || CASE WHEN node_id IS NULL THEN '' ELSE '"node_id":' || to_json(node_id) || ',' END
          || CASE WHEN value IS NULL THEN '' ELSE '"' || channel || '":' || to_json(value) || ',' END
          || '"stampm":' || stampm || ',"stampf":' || stampf || ',"model_id":1}' AS message
FROM shaped
