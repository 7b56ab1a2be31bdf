SELECT day, page_engine_id AS engine_id, page_agent_id AS agent_id, page_type,
  count(*) AS views, count(DISTINCT user_id) AS users
FROM {{typed_calls}}
WHERE method = 'WriteUserEvent' AND page_agent_id IS NOT NULL
GROUP BY ALL
