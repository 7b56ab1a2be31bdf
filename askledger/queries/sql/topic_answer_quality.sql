WITH turns AS (
  SELECT *, (SELECT min(topic) FROM label_rows WHERE label_rows.timestamp = calls.timestamp) AS topic
  FROM {{typed_calls}} AS calls
  WHERE is_turn
)
SELECT topic, count(*) AS turns, count(*) FILTER (failed) AS failures,
  count(*) FILTER (source_count > 0) AS grounded, grounded / count(*) AS grounded_rate
FROM turns
GROUP BY topic
