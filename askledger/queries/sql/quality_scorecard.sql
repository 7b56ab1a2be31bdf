WITH coverage AS {{grounding_coverage_daily}}
SELECT
  (SELECT sum(grounded_answers) / sum(answers) FROM coverage) AS grounded_rate,
  (SELECT avg(avg_sources_per_answer) FROM coverage) AS avg_sources_per_answer,
  (SELECT avg(prompt_injection::INT) FROM {{user_inspections}}) AS injection_rate,
  (SELECT avg((sentiment = '부정')::INT) FROM label_rows WHERE sentiment IN ('긍정', '중립', '부정')) AS negative_rate
