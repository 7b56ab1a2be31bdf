WITH logs AS (FROM live_logs)
SELECT timestamp, day, substr(first(question ORDER BY receive_timestamp, question), 1, 2000) AS question_text
FROM {{readable_questions}} ANTI JOIN content_topics USING (timestamp)
GROUP BY ALL
