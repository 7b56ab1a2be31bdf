WITH counts AS (
  SELECT 'method' AS mix, day, method AS item, calls AS n FROM {{daily_queries_by_method}}
  UNION ALL SELECT 'answer_state', day, state, n FROM {{answer_state_daily}}
  UNION ALL SELECT 'client', day, client_name, count(*) FROM {{user_inspections}} GROUP BY ALL
)
SELECT *, n / sum(n) OVER (PARTITION BY mix, day) AS share FROM counts
