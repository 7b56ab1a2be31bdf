SELECT log_name, timestamp, insert_id, receive_timestamp, severity, trace, labels, json_payload
FROM (FROM log_archive UNION ALL BY NAME FROM {{first_deliveries}} WHERE NOT in_archive)
