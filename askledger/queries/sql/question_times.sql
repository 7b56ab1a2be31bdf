WITH logs AS (FROM log_archive UNION ALL FROM live_logs)
SELECT DISTINCT timestamp FROM {{readable_questions}}
