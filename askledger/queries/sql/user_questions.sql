SELECT timestamp, day, engine_id, user_id, question_text, answer_text, trace FROM {{typed_calls}} WHERE is_turn
