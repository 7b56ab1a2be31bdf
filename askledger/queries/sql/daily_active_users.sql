SELECT day, count(DISTINCT user_id) AS active_users, count(*) AS queries,
  (200 * queries + active_users) // nullif(2 * active_users, 0) / 100 AS queries_per_user
FROM {{typed_calls}}
WHERE is_query
GROUP BY day
