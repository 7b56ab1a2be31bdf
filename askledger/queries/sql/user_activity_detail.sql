SELECT timestamp, day, user_id, method, coalesce(state, '') AS state, source_count, severity
FROM {{typed_calls}}
WHERE is_query
