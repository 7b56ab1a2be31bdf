SELECT day, engine_id, count(*) AS queries FROM {{typed_calls}} WHERE is_query GROUP BY ALL
