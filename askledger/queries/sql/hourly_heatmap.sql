SELECT dayname(timestamp) AS weekday, hour(timestamp) AS hour_of_day, count(*) AS queries
FROM {{typed_calls}}
WHERE is_query
GROUP BY ALL
