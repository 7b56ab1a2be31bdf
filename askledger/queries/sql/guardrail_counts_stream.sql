WITH logs AS (
  SELECT DISTINCT ON (log_name, timestamp, insert_id) live.* EXCLUDE (day, client_name, family, archivable)
  FROM (WITH logs AS (FROM live_logs) FROM {{entry_families}}) AS live
  WHERE family = 'guardrail_user' AND receive_timestamp <= timestamp + INTERVAL 3 HOUR
  ORDER BY receive_timestamp
)
SELECT date_trunc('hour', timestamp) AS hour_start, count(*) AS checks,
  count(*) FILTER (match_found) AS matches,
  count(*) FILTER (verdict = 'SANITIZATION_VERDICT_BLOCK') AS block_verdicts,
  count(*) FILTER (prompt_injection) AS injection_attempts
FROM {{user_inspections}}
GROUP BY ALL
