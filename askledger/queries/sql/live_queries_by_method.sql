WITH logs AS (FROM live_logs)
SELECT * FROM {{daily_queries_by_method}} ORDER BY day, method
