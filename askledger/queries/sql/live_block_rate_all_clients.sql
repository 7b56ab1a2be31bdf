WITH logs AS (FROM live_logs)
SELECT day, operation, count(*) FILTER (match_found) AS blocked, count(*) AS inspected,
  (20000 * blocked + inspected) // (2 * inspected) / 100 AS block_pct
FROM {{typed_inspections}}
GROUP BY day, operation
ORDER BY day, operation NULLS FIRST
