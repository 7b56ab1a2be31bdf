WITH counts AS (
  SELECT 'sources' AS ranking, 15 AS places, source AS item, citations AS n FROM {{grounding_sources}}
  UNION ALL SELECT 'users', 20, user_id, total_queries FROM {{queries_per_user}}
)
SELECT ranking, row_number() OVER (PARTITION BY ranking ORDER BY n DESC, item NULLS LAST) AS place, item, n
FROM counts
QUALIFY place <= places
