SELECT 'activity' AS table_name, * FROM {{activity_flatten}}
UNION ALL BY NAME
SELECT 'inspections' AS table_name, * FROM {{inspections_flatten}}
