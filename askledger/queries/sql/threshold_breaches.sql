SELECT * FROM (
  SELECT day, 'p95_sec' AS metric, agent_id, p95_sec AS observed, 20::DOUBLE AS threshold
  FROM {{response_latency_daily}}
  UNION ALL SELECT day, 'failure_pct', NULL, failure_pct, 5 FROM {{daily_failure_rate}}
  UNION ALL SELECT day, 'negative_pct', NULL, negative_pct, 25 FROM {{sentiment_daily}}
)
WHERE observed > threshold
