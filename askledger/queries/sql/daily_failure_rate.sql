SELECT day, count(*) FILTER (failed) AS failures, count(*) AS total,
  (20000 * failures + total) // (2 * total) / 100 AS failure_pct
FROM {{typed_calls}}
GROUP BY day
