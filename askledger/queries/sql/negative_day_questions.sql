SELECT timestamp, day, negative_pct, engine_id, user_id, question_text, answer_text
FROM {{user_questions}} JOIN {{sentiment_daily}} USING (day)
WHERE negative_pct > 25 AND timestamp IN (SELECT timestamp FROM label_rows WHERE sentiment = '부정')
