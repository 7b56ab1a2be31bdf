SELECT day, method, count(*) AS calls FROM {{typed_calls}} WHERE is_query GROUP BY ALL
