SELECT chosen.agent_id, count(*) AS turns, count(latency_ms) AS timed_turns,
  avg(latency_ms) / 1000 AS avg_latency_sec, max(latency_ms) / 1000 AS max_latency_sec
FROM (SELECT DISTINCT trace, unnest(agent_ids) AS agent_id FROM {{typed_calls}}) AS chosen
LEFT JOIN {{ranked_latencies}} USING (trace)
WHERE trace IS NOT NULL AND chosen.agent_id IS NOT NULL
GROUP BY ALL
