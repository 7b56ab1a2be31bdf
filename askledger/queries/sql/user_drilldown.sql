SELECT user_id, method, day, count(*) AS records, avg(source_count) AS avg_source_count
FROM {{user_activity_detail}}
GROUP BY ALL
