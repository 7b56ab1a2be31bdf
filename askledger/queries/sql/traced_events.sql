SELECT log_name, family, trace, timestamp,
  CASE WHEN json_valid(labels) THEN labels ->> '$."event.name"' END AS event,
  event = 'gen_ai.user.message' AS is_request,
  event = 'gen_ai.choice' AS is_response,
  CASE WHEN json_valid(resource.labels) THEN json_value(resource.labels, '$.agent_id') ->> '$' END AS agent_id
FROM {{entry_families}}
WHERE trace IS NOT NULL
