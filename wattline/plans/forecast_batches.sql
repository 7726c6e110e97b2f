-- One JSON array of {name, method, time, value} per forecast run, in target order.
SELECT sensor_id, method, issued_at, count(*) AS n_points,
       min(target_ts) AS first_target, max(target_ts) AS last_target,
       '[' || string_agg(json_object('name', sensor_id, 'method', method,
                                     'time', strftime(target_ts, '%Y-%m-%dT%H:%M:%S.%gZ'),
                                     'value', value)::VARCHAR, ',' ORDER BY target_ts) || ']' AS payload
FROM (SELECT DISTINCT * FROM forecast_history)
GROUP BY sensor_id, method, issued_at
