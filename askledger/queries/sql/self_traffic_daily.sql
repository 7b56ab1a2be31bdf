WITH logs AS (FROM live_logs), daily AS (
  SELECT day,
    count(*) FILTER (client_name = 'MODEL_API') AS self_rows,
    count(*) FILTER (user_traffic) AS user_rows,
    count(*) - self_rows - user_rows AS other_rows
  FROM {{typed_inspections}}
  GROUP BY day
)
SELECT today.*, today.self_rows / nullif(yesterday.self_rows, 0) AS growth
FROM daily AS today LEFT JOIN daily AS yesterday ON yesterday.day = today.day - INTERVAL 1 DAY
