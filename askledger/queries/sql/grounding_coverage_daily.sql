SELECT day, count(*) AS answers, count(*) FILTER (source_count > 0) AS grounded_answers,
  (20000 * grounded_answers + answers) // (2 * answers) / 100 AS grounded_pct,
  (200 * sum(source_count) + answers) // (2 * answers) / 100 AS avg_sources_per_answer
FROM {{typed_calls}}
WHERE is_turn
GROUP BY day
