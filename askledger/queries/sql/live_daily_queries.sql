WITH logs AS (FROM live_logs)
SELECT day, sum(queries)::BIGINT AS queries FROM {{daily_queries}} GROUP BY day ORDER BY day
