WITH view_rows (view_name, fields, counts) AS (
  SELECT 'daily_queries', to_json(v), queries FROM {{daily_queries}} v
  UNION ALL SELECT 'daily_queries_by_method', to_json(v), calls FROM {{daily_queries_by_method}} v
  UNION ALL SELECT 'daily_agent_calls', to_json(v), agent_calls FROM {{daily_agent_calls}} v
  UNION ALL SELECT 'queries_per_user', to_json(v), agent_calls + searches + total_queries FROM {{queries_per_user}} v
  UNION ALL SELECT 'daily_active_users', to_json(v), active_users + queries FROM {{daily_active_users}} v
  UNION ALL SELECT 'daily_failure_rate', to_json(v), failures + total FROM {{daily_failure_rate}} v
  UNION ALL SELECT 'answer_state_daily', to_json(v), n FROM {{answer_state_daily}} v
  UNION ALL SELECT 'hourly_heatmap', to_json(v), queries FROM {{hourly_heatmap}} v
  UNION ALL SELECT 'user_activity_detail', to_json(v), source_count FROM {{user_activity_detail}} v
  UNION ALL SELECT 'search_queries', to_json(v), 0 FROM {{search_queries}} v
  UNION ALL SELECT 'user_questions', to_json(v), 0 FROM {{user_questions}} v
  UNION ALL SELECT 'guardrail_block_daily', to_json(v), blocked + inspected FROM {{guardrail_block_daily}} v
  UNION ALL SELECT 'guardrail_threats_daily', to_json(v), dangerous + harassment + hate_speech + sexually_explicit + csam FROM {{guardrail_threats_daily}} v
  UNION ALL SELECT 'guardrail_threats_long', to_json(v), threat_count FROM {{guardrail_threats_long}} v
  UNION ALL SELECT 'guardrail_by_client', to_json(v), blocked + inspected FROM {{guardrail_by_client}} v
  UNION ALL SELECT 'guardrail_verdict_daily', to_json(v), checks + blocked + injection_attempts FROM {{guardrail_verdict_daily}} v
  UNION ALL SELECT 'agent_usage_daily', to_json(v), calls + users FROM {{agent_usage_daily}} v
  UNION ALL SELECT 'agent_page_views', to_json(v), views + users FROM {{agent_page_views}} v
  UNION ALL SELECT 'response_latency_daily', to_json(v), responses FROM {{response_latency_daily}} v
  UNION ALL SELECT 'user_agent_trace', to_json(v), turns FROM {{user_agent_trace}} v
  UNION ALL SELECT 'grounding_sources', to_json(v), citations FROM {{grounding_sources}} v
  UNION ALL SELECT 'grounding_coverage_daily', to_json(v), answers + grounded_answers FROM {{grounding_coverage_daily}} v
  UNION ALL SELECT 'topic_distribution', to_json(v), n FROM {{topic_distribution}} v
  UNION ALL SELECT 'intent_distribution', to_json(v), n FROM {{intent_distribution}} v
  UNION ALL SELECT 'sentiment_daily', to_json(v), positive + neutral + negative FROM {{sentiment_daily}} v
), allowed (selection, name, choices) AS (
  VALUES ('agent', 'agent_id', ['long_report', 'preview_assistant']),
    ('method', 'method', ['StreamAssist']), ('method', 'state', ['SUCCEEDED']),
    ('client', 'client_name', ['ASSISTANT_NON_BUSINESS']), ('client', 'operation', ['SANITIZE_USER_PROMPT', '(null)']),
    ('topic', 'topic', ['급여', '보안']), ('topic', 'day', ['2024-03-12 00:00:00+00', '2024-03-13 00:00:00+00'])
), selections AS (
  SELECT DISTINCT selection FROM allowed
), selected AS (
  FROM view_rows, selections
  WHERE NOT EXISTS (
    FROM allowed
    WHERE allowed.selection = selections.selection AND list_contains(json_keys(fields), name)
      AND NOT list_contains(choices, ifnull(fields ->> name, '(null)'))
  )
)
SELECT selection, view_name, count(counts) AS row_count, sum(ifnull(counts, 0))::BIGINT AS total
FROM (SELECT selection, view_name FROM selections, {{dashboard_views_publish}})
LEFT JOIN selected USING (selection, view_name)
WHERE NOT starts_with(view_name, 'log_source')
GROUP BY ALL
