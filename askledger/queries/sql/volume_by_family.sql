WITH logs AS (FROM live_logs)
SELECT family, count(*) AS row_count,
  sum(strlen(concat(json_payload, text_payload)))::BIGINT AS payload_bytes, archivable AS archived
FROM {{entry_families}}
GROUP BY ALL
