SELECT day, operation, count(*) AS checks,
  count(*) FILTER (verdict = 'SANITIZATION_VERDICT_BLOCK') AS blocked,
  count(*) FILTER (prompt_injection) AS injection_attempts
FROM {{user_inspections}}
GROUP BY ALL
