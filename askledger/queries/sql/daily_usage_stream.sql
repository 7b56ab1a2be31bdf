WITH logs AS (FROM log_archive)
SELECT day, engine_id, count(*) AS queries, count(*) FILTER (is_turn) AS agent_calls,
  count(DISTINCT user_id) AS active_users
FROM {{typed_calls}}
WHERE is_query
GROUP BY ALL
