SELECT day, count(*) AS agent_calls FROM {{typed_calls}} WHERE is_turn GROUP BY ALL
