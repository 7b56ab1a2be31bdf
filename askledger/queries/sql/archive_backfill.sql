SELECT log_name, timestamp, insert_id, receive_timestamp, severity, trace, labels, json_payload
FROM {{first_deliveries}}
