WITH logs AS (FROM log_archive), users (name) AS (
  VALUES ('vovoke.lemdalra0@corp.example'), ('Vovoke.lemdalra0@corp.example'), ('svc-batch@corp.example')
), judged AS (
  SELECT *, ends_with(log_name, 'user_activity') AS is_call,
    is_call AND EXISTS (
      FROM users
      WHERE CASE WHEN json_valid(json_payload) THEN (json_value(json_payload, '$.userIamPrincipal') ->> '$') = name
        ELSE contains(json_payload, '"' || name || '"') END
    ) AS is_theirs
  FROM logs
), fates AS (
  SELECT 'log_archive' AS table_name, timestamp, log_name,
    is_theirs OR (NOT is_call AND trace IN (SELECT trace FROM judged WHERE is_theirs)) AS erased
  FROM judged
  UNION ALL
  SELECT 'content_topics', timestamp, NULL, timestamp IN (SELECT timestamp FROM judged WHERE is_theirs)
  FROM content_topics
)
SELECT table_name, date_trunc('day', timestamp) AS day, log_name,
  count(*) FILTER (erased IS NOT TRUE) AS kept, count(*) FILTER (erased) AS removed
FROM fates
GROUP BY ALL
