-- Each node on an spm/ topic once, with its first receipt and message id.
SELECT substr(topic, 5) AS node_id, min(received_at) AS first_seen, min(msg_id) AS first_msg_id
FROM phasor_messages WHERE starts_with(topic, 'spm/') GROUP BY 1
