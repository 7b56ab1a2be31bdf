SELECT * FROM {{dashboard_views_publish}}
