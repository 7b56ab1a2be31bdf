SELECT log_name, timestamp, insert_id, receive_timestamp, severity, trace, labels, json_payload, inserted
FROM (
  SELECT *, false AS inserted FROM log_archive
  UNION ALL BY NAME
  SELECT *, true AS inserted FROM {{first_deliveries}} WHERE in_reach AND NOT in_archive
)
