-- Expects a relation `replies` with the columns run_id, timestamp and reply.
WITH unfenced AS (
  SELECT *, reply.regexp_replace('^\s*```([jJ][sS][oO][nN])?', '').regexp_replace('```\s*$', '') AS body
  FROM replies
), parsed AS (
  SELECT *, CASE WHEN json_valid(body) THEN body::JSON END AS doc FROM unfenced
)
SELECT run_id, timestamp, date_trunc('day', timestamp) AS day,
  json_value(doc, '$.topic') ->> '$' AS topic,
  json_value(doc, '$.intent') ->> '$' AS intent,
  json_value(doc, '$.sentiment') ->> '$' AS sentiment
FROM parsed
