WITH logs AS (FROM live_logs)
SELECT * FROM {{answer_state_daily}} ORDER BY day, state
