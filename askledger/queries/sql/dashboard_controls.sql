WITH logs AS (
  FROM log_archive WHERE timestamp::DATE BETWEEN '2024-03-04' AND '2024-03-31'
), label_rows AS (
  FROM content_topics WHERE day::DATE BETWEEN '2024-03-04' AND '2024-03-31'
), totals (view_name, row_count, total) AS (
  SELECT 'daily_queries', count(*), sum(queries) FROM {{daily_queries}} WHERE engine_id = 'helpdesk_1001'
  UNION ALL SELECT 'daily_failure_rate', count(*), sum(failures) FROM {{daily_failure_rate}}
  UNION ALL SELECT 'agent_usage_daily', count(*), sum(calls) FROM {{agent_usage_daily}}
    WHERE engine_id = 'helpdesk_1001'
  UNION ALL SELECT 'agent_page_views', count(*), sum(views) FROM {{agent_page_views}}
    WHERE engine_id = 'helpdesk_1001'
  UNION ALL SELECT 'guardrail_block_daily', count(*), sum(blocked) FROM {{guardrail_block_daily}}
  UNION ALL SELECT 'user_activity_detail', count(*), sum(source_count) FROM {{user_activity_detail}}
    WHERE user_id = 'svc-batch@corp.example'
  UNION ALL SELECT 'user_questions', count(*), count(answer_text) FROM {{user_questions}}
    WHERE engine_id = 'helpdesk_1001' AND user_id = 'svc-batch@corp.example'
  UNION ALL SELECT 'topic_distribution', count(*), sum(n) FROM {{topic_distribution}}
  UNION ALL SELECT 'queries_per_user', count(*), sum(total_queries) FROM {{queries_per_user}}
    WHERE user_id = 'svc-batch@corp.example'
  UNION ALL SELECT 'hourly_heatmap', count(*), sum(queries) FROM {{hourly_heatmap}}
  UNION ALL SELECT 'grounding_sources', count(*), sum(citations) FROM {{grounding_sources}}
)
SELECT view_name, row_count, coalesce(total, 0)::BIGINT AS total FROM totals
