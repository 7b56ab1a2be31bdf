WITH logs AS (FROM live_logs)
SELECT DISTINCT ON (log_name, timestamp, insert_id) live.*,
  EXISTS (
    FROM log_archive AS old
    WHERE old.log_name = live.log_name AND old.timestamp = live.timestamp
      AND old.insert_id IS NOT DISTINCT FROM live.insert_id
  ) AS in_archive,
  timestamp >= (SELECT coalesce(max(timestamp), to_timestamp(0)) FROM log_archive) - INTERVAL 3 HOUR AS in_reach
FROM {{entry_families}} AS live
WHERE archivable
ORDER BY receive_timestamp
