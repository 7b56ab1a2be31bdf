WITH logs AS (FROM live_logs)
SELECT * FROM {{daily_failure_rate}} ORDER BY day
