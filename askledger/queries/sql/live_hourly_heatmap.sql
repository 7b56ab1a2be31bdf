WITH logs AS (FROM live_logs)
SELECT * FROM {{hourly_heatmap}} ORDER BY hour_of_day, weekday
