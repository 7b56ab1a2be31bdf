SELECT *,
  date_trunc('day', timestamp) AS day,
  CASE WHEN json_valid(labels) THEN json_value(labels, '$."guardrail.example/client_name"') ->> '$' END AS client_name,
  CASE
    WHEN ends_with(log_name, 'user_activity') THEN 'activity'
    WHEN ends_with(log_name, 'gen_ai.user.message') OR ends_with(log_name, 'gen_ai.choice') THEN 'turn_event'
    WHEN ends_with(log_name, 'api_errors') THEN 'api_error'
    WHEN NOT ends_with(log_name, 'sanitize_operations') THEN 'unrelated'
    WHEN starts_with(client_name, 'ASSISTANT') THEN 'guardrail_user'
    ELSE 'guardrail_other'
  END AS family,
  family NOT IN ('unrelated', 'guardrail_other') AS archivable
FROM logs
