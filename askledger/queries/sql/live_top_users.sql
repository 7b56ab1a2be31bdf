WITH logs AS (FROM live_logs)
SELECT * FROM {{queries_per_user}} ORDER BY total_queries DESC, user_id NULLS LAST LIMIT 50
