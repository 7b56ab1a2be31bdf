WITH logs AS (
  FROM log_archive
  WHERE timestamp >= TIMESTAMPTZ '2024-01-01 00:00:00+00' AND timestamp < TIMESTAMPTZ '2024-03-01 00:00:00+00'
)
SELECT log_name, timestamp, insert_id, method, engine_id, user_id,
  if(is_turn, question_text, query_text) AS question_text,
  if(is_turn, answer_text, NULL) AS answer_text,
  trace
FROM {{typed_calls}}
WHERE is_query
