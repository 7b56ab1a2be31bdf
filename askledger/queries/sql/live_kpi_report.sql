WITH reports (report, day, item, hour_of_day, measures) AS (
  SELECT 'daily_queries', day, NULL::VARCHAR, NULL::BIGINT, MAP {'queries': queries::DOUBLE}
  FROM {{live_daily_queries}}
  UNION ALL SELECT 'daily_queries_by_method', day, method, NULL, MAP {'calls': calls}
  FROM {{live_queries_by_method}}
  UNION ALL SELECT 'daily_agent_calls', day, NULL, NULL, MAP {'agent_calls': agent_calls}
  FROM {{live_agent_calls}}
  UNION ALL SELECT 'live_top_users', NULL, user_id, NULL,
    MAP {'agent_calls': agent_calls, 'searches': searches, 'total_queries': total_queries}
  FROM {{live_top_users}}
  UNION ALL SELECT 'daily_active_users', day, NULL, NULL,
    MAP {'active_users': active_users, 'queries': queries, 'queries_per_user': queries_per_user}
  FROM {{live_active_users}}
  UNION ALL SELECT 'daily_failure_rate', day, NULL, NULL,
    MAP {'failures': failures, 'total': total, 'failure_pct': failure_pct}
  FROM {{live_failure_rate}}
  UNION ALL SELECT 'answer_state_daily', day, state, NULL, MAP {'n': n}
  FROM {{live_answer_states}}
  UNION ALL SELECT 'hourly_heatmap', NULL, weekday, hour_of_day, MAP {'queries': queries}
  FROM {{live_hourly_heatmap}}
  UNION ALL SELECT 'live_block_rate_all_clients', day, operation, NULL,
    MAP {'blocked': blocked, 'inspected': inspected, 'block_pct': block_pct}
  FROM {{live_block_rate_all_clients}}
  UNION ALL SELECT 'live_threats_all_clients', day, NULL, NULL,
    MAP {'dangerous': dangerous, 'harassment': harassment, 'hate_speech': hate_speech,
         'sexually_explicit': sexually_explicit, 'csam': csam}
  FROM {{live_threats_all_clients}}
)
SELECT report, day, item, hour_of_day, unnest(map_keys(measures)) AS measure, unnest(map_values(measures)) AS amount
FROM reports
