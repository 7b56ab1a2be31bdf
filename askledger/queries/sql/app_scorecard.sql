SELECT engine_id, display_name, observability_enabled,
  count(timestamp) AS activity_rows,
  count(*) FILTER (user_id = '<elided>') AS masked_rows,
  count(*) FILTER (is_query) AS queries,
  count(DISTINCT user_id) FILTER (is_query) AS users,
  avg(failed::INT) AS failure_rate,
  avg((source_count > 0)::INT) FILTER (is_turn) AS grounded_rate
FROM {{typed_calls}} FULL JOIN engine_settings USING (engine_id)
GROUP BY ALL
