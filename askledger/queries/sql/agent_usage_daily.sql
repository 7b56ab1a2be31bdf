SELECT day, engine_id, agent_id, count(*) AS calls, count(DISTINCT user_id) AS users
FROM (SELECT day, engine_id, user_id, unnest(agent_ids) AS agent_id FROM {{typed_calls}})
GROUP BY ALL
