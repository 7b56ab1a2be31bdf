SELECT day, coalesce(state, 'UNKNOWN') AS state, count(*) AS n
FROM {{typed_calls}}
WHERE is_turn
GROUP BY ALL
