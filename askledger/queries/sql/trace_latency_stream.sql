WITH logs AS (FROM live_logs)
SELECT trace, agent_id, request_ts, response_ts, latency_ms
FROM {{assembled_turns}}
WHERE response_ts >= request_ts
