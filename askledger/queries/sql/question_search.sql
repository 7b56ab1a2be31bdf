SELECT timestamp, engine_id, user_id, question_text, answer_text,
  contains(question_text, 'invoice') IS TRUE AS in_question,
  contains(answer_text, 'invoice') IS TRUE AS in_answer
FROM {{user_questions}}
WHERE in_question OR in_answer
ORDER BY timestamp DESC
