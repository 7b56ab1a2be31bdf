SELECT timestamp, day, engine_id, user_id, query_text, trace FROM {{typed_calls}} WHERE method = 'Search'
