WITH logs AS (FROM log_archive)
SELECT day, count(*) AS activity_rows,
  count(*) FILTER (NOT readable) AS unreadable,
  count(engine_id) AS with_engine,
  count(*) FILTER (is_turn) AS turns,
  count(*) FILTER (is_turn AND user_id = '<elided>') AS masked,
  count(answer_text) FILTER (is_turn AND user_id IS DISTINCT FROM '<elided>') AS answered,
  turns - masked - answered AS unanswered
FROM {{typed_calls}}
GROUP BY day
