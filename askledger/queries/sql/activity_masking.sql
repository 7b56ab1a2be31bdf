WITH judged AS (
  SELECT calls.*, (observability_enabled AND sensitive_logging_enabled) IS NOT TRUE AS masked
  FROM {{activity_flatten}} AS calls LEFT JOIN engine_settings USING (engine_id)
)
SELECT log_name, timestamp, insert_id, method, engine_id, masked,
  if(masked AND user_id IS NOT NULL, '<elided>', user_id) AS user_id,
  if(masked AND query_text IS NOT NULL, '<elided>', query_text) AS query_text,
  if(masked AND question_text IS NOT NULL, '<elided>', question_text) AS question_text,
  if(masked AND answer_text IS NOT NULL, '<elided>', answer_text) AS answer_text
FROM judged
