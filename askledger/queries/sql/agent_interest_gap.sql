WITH viewed AS (
  SELECT agent_id, sum(views)::BIGINT AS n FROM {{agent_page_views}} WHERE page_type = 'agent' GROUP BY ALL
), chosen AS (
  SELECT agent_id, sum(calls)::BIGINT AS n FROM {{agent_usage_daily}} WHERE agent_id IS NOT NULL GROUP BY ALL
)
SELECT agent_id, coalesce(viewed.n, 0) AS views, coalesce(chosen.n, 0) AS calls,
  calls / viewed.n AS calls_per_view, calls = 0 AS unused
FROM viewed FULL JOIN chosen USING (agent_id)
