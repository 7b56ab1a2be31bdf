-- Exact ranks, which the query's sketch matches on groups of up to some thousand turns.
SELECT day, agent_id, count(*) AS responses,
  min(seconds) FILTER (100 * place >= 50 * n) AS p50_sec,
  min(seconds) FILTER (100 * place >= 95 * n) AS p95_sec
FROM {{ranked_latencies}}
GROUP BY ALL
