SELECT day, operation, count(*) FILTER (match_found) AS blocked, count(*) AS inspected,
  (20000 * blocked + inspected) // (2 * inspected) / 100 AS block_pct
FROM {{user_inspections}}
GROUP BY day, operation
