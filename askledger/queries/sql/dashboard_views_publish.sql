SELECT 'log_source_all' AS view_name, count(*) AS row_count FROM log_archive
UNION ALL SELECT 'log_source', count(*) FROM logs
UNION ALL SELECT 'daily_queries', count(*) FROM {{daily_queries}}
UNION ALL SELECT 'daily_queries_by_method', count(*) FROM {{daily_queries_by_method}}
UNION ALL SELECT 'daily_agent_calls', count(*) FROM {{daily_agent_calls}}
UNION ALL SELECT 'queries_per_user', count(*) FROM {{queries_per_user}}
UNION ALL SELECT 'daily_active_users', count(*) FROM {{daily_active_users}}
UNION ALL SELECT 'daily_failure_rate', count(*) FROM {{daily_failure_rate}}
UNION ALL SELECT 'answer_state_daily', count(*) FROM {{answer_state_daily}}
UNION ALL SELECT 'hourly_heatmap', count(*) FROM {{hourly_heatmap}}
UNION ALL SELECT 'user_activity_detail', count(*) FROM {{user_activity_detail}}
UNION ALL SELECT 'search_queries', count(*) FROM {{search_queries}}
UNION ALL SELECT 'user_questions', count(*) FROM {{user_questions}}
UNION ALL SELECT 'guardrail_block_daily', count(*) FROM {{guardrail_block_daily}}
UNION ALL SELECT 'guardrail_threats_daily', count(*) FROM {{guardrail_threats_daily}}
UNION ALL SELECT 'guardrail_threats_long', count(*) FROM {{guardrail_threats_long}}
UNION ALL SELECT 'guardrail_by_client', count(*) FROM {{guardrail_by_client}}
UNION ALL SELECT 'guardrail_verdict_daily', count(*) FROM {{guardrail_verdict_daily}}
UNION ALL SELECT 'agent_usage_daily', count(*) FROM {{agent_usage_daily}}
UNION ALL SELECT 'agent_page_views', count(*) FROM {{agent_page_views}}
UNION ALL SELECT 'response_latency_daily', count(*) FROM {{response_latency_daily}}
UNION ALL SELECT 'user_agent_trace', count(*) FROM {{user_agent_trace}}
UNION ALL SELECT 'grounding_sources', count(*) FROM {{grounding_sources}}
UNION ALL SELECT 'grounding_coverage_daily', count(*) FROM {{grounding_coverage_daily}}
UNION ALL SELECT 'topic_distribution', count(*) FROM {{topic_distribution}}
UNION ALL SELECT 'intent_distribution', count(*) FROM {{intent_distribution}}
UNION ALL SELECT 'sentiment_daily', count(*) FROM {{sentiment_daily}}
