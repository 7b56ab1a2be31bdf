WITH logs AS (FROM log_archive)
SELECT log_name, timestamp, insert_id, severity, trace, user_id, method, engine_id, state,
  query_text, question_text, answer_text, agent_ids, sources, page_agent_id, page_type
FROM {{typed_calls}}
