WITH replies AS (FROM model_replies)
SELECT * EXCLUDE (day) FROM {{reply_labels}}
