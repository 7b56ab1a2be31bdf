WITH replies AS (
  SELECT DISTINCT ON (timestamp) *
  FROM model_replies ANTI JOIN content_topics USING (timestamp)
  ORDER BY run_id, reply NULLS LAST
)
SELECT * FROM content_topics UNION ALL SELECT * EXCLUDE (run_id) FROM {{reply_labels}}
