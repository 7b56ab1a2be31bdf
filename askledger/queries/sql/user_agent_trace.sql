WITH callers AS (
  SELECT trace, max(user_id) AS user_id FROM {{typed_calls}} GROUP BY ALL
), turns AS (
  SELECT trace, max(agent_id) AS agent_id,
    max(timestamp) FILTER (is_request) AS asked,
    max(timestamp) FILTER (is_response) AS answered,
    (epoch_us(answered) - epoch_us(asked)) // 1000 AS ms
  FROM {{traced_events}}
  WHERE contains(log_name, '2Fgen_ai')
  GROUP BY trace
)
SELECT date_trunc('day', coalesce(asked, answered)) AS day, user_id, agent_id, count(*) AS turns,
  sign(sum(ms)) * ((abs(sum(ms)) + 5 * count(ms)) // nullif(10 * count(ms), 0)) / 100 AS avg_latency_sec
FROM turns JOIN callers USING (trace)
GROUP BY ALL
