WITH ids AS (
  SELECT count(*) AS n, count(DISTINCT timestamp) AS times, count(DISTINCT log_name) AS names
  FROM live_logs
  WHERE insert_id IS NOT NULL
  GROUP BY insert_id
  HAVING n > 1
), identities AS (
  SELECT count(*) AS n, count(DISTINCT receive_timestamp) AS arrivals,
    count(DISTINCT (severity, trace, labels, resource, json_payload, text_payload, http_request)) AS contents
  FROM live_logs
  GROUP BY log_name, timestamp, insert_id
  HAVING n > 1
)
SELECT count(*) AS total_rows, count(*) - count(insert_id) AS null_id_rows,
  (SELECT count(*) FROM ids) AS reused_ids,
  (SELECT coalesce(sum(n), 0)::BIGINT FROM ids) AS reused_id_rows,
  (SELECT count(*) FROM ids WHERE times > 1) AS ids_across_timestamps,
  (SELECT count(*) FROM ids WHERE names > 1) AS ids_across_logs,
  (SELECT count(*) FROM identities) AS colliding_keys,
  (SELECT coalesce(sum(n), 0)::BIGINT FROM identities) AS colliding_rows,
  (SELECT count(*) FROM identities WHERE arrivals = 1 AND contents = 1) AS identical_keys,
  (SELECT count(*) FROM identities WHERE contents > 1) AS conflicting_keys
FROM live_logs
