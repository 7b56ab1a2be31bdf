SELECT trace, max(agent_id) AS agent_id,
  count(*) FILTER (is_request) AS requests,
  count(*) FILTER (is_response) AS responses,
  max(timestamp) FILTER (is_request) AS request_ts,
  max(timestamp) FILTER (is_response) AS response_ts,
  (epoch_us(response_ts) - epoch_us(request_ts)) // 1000 AS latency_ms
FROM {{traced_events}}
WHERE family = 'turn_event'
GROUP BY trace
