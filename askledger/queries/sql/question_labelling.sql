WITH replies AS (
  SELECT 0 AS run_id, timestamp,
    (SELECT first(reply ORDER BY rule_id) FROM model_rules WHERE contains(question_text, cue)) AS reply
  FROM {{pending_questions}}
)
SELECT * EXCLUDE (run_id) FROM {{reply_labels}}
