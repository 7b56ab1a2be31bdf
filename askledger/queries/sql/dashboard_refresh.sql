WITH logs AS (
  FROM (
    FROM log_archive
    UNION ALL BY NAME
    SELECT * EXCLUDE (day, client_name, family, archivable) FROM {{first_deliveries}}
    WHERE in_reach AND NOT in_archive
  )
  WHERE timestamp >= TIMESTAMPTZ '2024-02-01 06:00:00+00'
), label_rows AS (
  FROM content_topics UNION ALL FROM {{question_labelling}}
), figures AS (
  SELECT day, queries, active_users FROM {{daily_active_users}}
  UNION ALL BY NAME SELECT day, failures, total FROM {{daily_failure_rate}}
  UNION ALL BY NAME SELECT day, blocked FROM {{guardrail_block_daily}}
  UNION ALL BY NAME SELECT day, answers, grounded_answers FROM {{grounding_coverage_daily}}
  UNION ALL BY NAME SELECT day, responses FROM {{response_latency_daily}}
  UNION ALL BY NAME SELECT day, negative FROM {{sentiment_daily}}
)
SELECT day, sum(ifnull(COLUMNS(* EXCLUDE (day)), 0))::BIGINT FROM figures GROUP BY day
