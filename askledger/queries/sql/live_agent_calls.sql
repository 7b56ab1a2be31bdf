WITH logs AS (FROM live_logs)
SELECT * FROM {{daily_agent_calls}} ORDER BY day
