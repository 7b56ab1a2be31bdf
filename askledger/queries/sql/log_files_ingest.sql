WITH parsed AS (
  SELECT file_name, raw_line, CASE WHEN json_valid(raw_line) THEN raw_line::JSON END AS doc
  FROM log_file_lines
  WHERE trim(raw_line, ' ') <> ''
), timed AS (
  SELECT *, [
    try_cast(regexp_extract(t, '^\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d+)?(Z|[+-]\d\d:\d\d)$')
      .regexp_replace('(\.\d{6})\d+', '\1') AS TIMESTAMPTZ)
    FOR t IN [upper(doc ->> 'timestamp'), upper(doc ->> 'receive_timestamp')]
  ] AS times
  FROM parsed
), judged AS (
  SELECT *, CASE
    WHEN json_type(doc) IS DISTINCT FROM 'OBJECT' THEN 'malformed'
    WHEN list_count(times) < 2 THEN 'bad_time'
    WHEN coalesce(json_value(doc, '$.log_name') ->> '$', '') = '' THEN 'no_log_name'
    ELSE 'ok'
  END AS status
  FROM timed
)
SELECT file_name, status, raw_line FROM judged WHERE status <> 'ok'
UNION ALL BY NAME
SELECT file_name, status, times[1] AS timestamp, times[2] AS receive_timestamp,
  json_value(doc, '$.log_name') ->> '$' AS log_name,
  json_value(doc, '$.insert_id') ->> '$' AS insert_id,
  json_value(doc, '$.severity') ->> '$' AS severity,
  json_value(doc, '$.trace') ->> '$' AS trace,
  json_value(doc, '$.json_payload.logMetadata.methodName') ->> '$' AS method,
  json_value(doc, '$.labels."guardrail.example/client_name"') ->> '$' AS client_name
FROM judged
WHERE status = 'ok'
