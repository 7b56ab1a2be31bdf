SELECT trace, agent_id, latency_ms, date_trunc('day', response_ts) AS day,
  (latency_ms + 5) // 10 / 100 AS seconds,
  row_number() OVER (PARTITION BY day, agent_id ORDER BY latency_ms) AS place,
  count(*) OVER (PARTITION BY day, agent_id) AS n
FROM {{assembled_turns}}
WHERE response_ts >= request_ts
