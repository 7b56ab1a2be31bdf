SELECT 'topic' AS breakdown, topic AS item, count(*) AS n FROM label_rows WHERE topic IS NOT NULL GROUP BY ALL
UNION ALL SELECT 'intent', intent, count(*) FROM label_rows WHERE intent IS NOT NULL GROUP BY ALL
UNION ALL SELECT 'blocked_by_operation', operation, count(*) FILTER (match_found) FROM {{user_inspections}} GROUP BY ALL
