WITH causes AS (
  SELECT day, engine_id, method, count(*) FILTER (failed) AS failures, count(*) AS total
  FROM {{typed_calls}}
  GROUP BY ALL
)
SELECT causes.*, causes.failures / daily.failures AS failure_share,
  (SELECT count(*) FROM logs WHERE ends_with(log_name, 'api_errors') AND date_trunc('day', timestamp) = causes.day) AS day_api_errors
FROM causes JOIN {{daily_failure_rate}} AS daily USING (day)
WHERE failure_pct > 5 AND causes.failures > 0
