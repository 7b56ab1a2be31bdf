WITH logs AS (FROM {{archive_incremental_merge}})
SELECT stage, day, log_name, count(*) AS row_count,
  sum(ifnull(strlen(json_payload), 0))::BIGINT AS payload_bytes,
  max(receive_timestamp) AS last_received
FROM (SELECT *, unnest(['adopted', 'merged', 'purged']) AS stage FROM {{entry_families}})
WHERE CASE stage WHEN 'adopted' THEN NOT inserted WHEN 'purged' THEN family <> 'guardrail_other' ELSE true END
GROUP BY ALL
