SELECT user_id,
  count(*) FILTER (is_turn) AS agent_calls,
  count(*) FILTER (NOT is_turn) AS searches,
  count(*) AS total_queries
FROM {{typed_calls}}
WHERE is_query
GROUP BY ALL
