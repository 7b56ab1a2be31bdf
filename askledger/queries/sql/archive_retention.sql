WITH logs AS (FROM log_archive), figures AS (
  SELECT date_trunc('day', timestamp) AS day, (timestamp >= '2024-02-01')::INT AS rows_left FROM logs
  UNION ALL BY NAME SELECT day, queries, active_users FROM {{daily_active_users}}
  UNION ALL BY NAME SELECT day, failures, total FROM {{daily_failure_rate}}
  UNION ALL BY NAME SELECT day, answers, grounded_answers FROM {{grounding_coverage_daily}}
  UNION ALL BY NAME SELECT day, blocked FROM {{guardrail_block_daily}}
)
SELECT day, day < '2024-02-01' AS expired, sum(ifnull(COLUMNS(* EXCLUDE (day)), 0))::BIGINT
FROM figures
GROUP BY day
