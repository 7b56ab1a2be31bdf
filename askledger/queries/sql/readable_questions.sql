SELECT log_name, timestamp, insert_id, receive_timestamp, day, coalesce(query_text, question_text) AS question
FROM {{typed_calls}}
WHERE is_query AND question <> '<elided>'
