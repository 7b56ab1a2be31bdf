WITH logs AS (FROM live_logs)
SELECT * FROM {{daily_active_users}} ORDER BY day
