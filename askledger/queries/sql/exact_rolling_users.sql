WITH logs AS (FROM log_archive), asked AS (
  SELECT day, user_id FROM {{typed_calls}} WHERE is_query
)
SELECT last.day, count(*) AS queries, count(DISTINCT user_id) AS unique_users,
  count(DISTINCT (asked.day, user_id)) FILTER (user_id IS NOT NULL) AS user_days
FROM (SELECT DISTINCT day FROM asked) AS last
JOIN asked ON asked.day BETWEEN last.day - INTERVAL 27 DAY AND last.day
GROUP BY ALL
