SELECT TIMESTAMPTZ '2024-03-18' AS read_time, * FROM (
  WITH log_archive AS (FROM main.log_archive WHERE timestamp < '2024-03-18'),
    logs AS (FROM log_archive WHERE timestamp >= '2023-12-19'),
    label_rows AS (FROM content_topics WHERE timestamp < '2024-03-18')
  FROM {{dashboard_views_publish}}
)
UNION ALL SELECT TIMESTAMPTZ '2024-05-01 06:00:00', * FROM {{dashboard_views_publish}}
UNION ALL SELECT TIMESTAMPTZ '2024-05-30', * FROM (
  WITH logs AS (FROM log_archive WHERE timestamp >= '2024-03-01') FROM {{dashboard_views_publish}}
)
