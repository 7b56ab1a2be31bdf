SELECT used.agent_id, display_name, known.agent_id IS NOT NULL AS listed,
  sum(calls)::BIGINT AS calls, max(users) AS peak_users, max(day) AS last_day
FROM {{agent_usage_daily}} AS used
LEFT JOIN agent_inventory AS known ON known.agent_id = used.agent_id
GROUP BY ALL
