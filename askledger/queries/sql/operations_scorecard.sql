SELECT count(*) FILTER (is_query) AS queries,
  count(*) FILTER (is_turn) AS agent_calls,
  count(DISTINCT (day, user_id)) FILTER (is_query AND user_id IS NOT NULL) AS user_days,
  count(DISTINCT user_id) FILTER (is_query) AS unique_users,
  queries / nullif(user_days, 0) AS queries_per_user_day,
  count(*) FILTER (failed) / nullif(count(*), 0) AS failure_rate,
  (SELECT count(*) FROM {{user_inspections}} WHERE match_found) AS blocked
FROM {{typed_calls}}
