SELECT log_name, timestamp, insert_id, receive_timestamp, severity, trace, labels,
  resource.labels AS resource_labels, json_payload
FROM log_archive
