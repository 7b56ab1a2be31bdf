-- The bound never falls, so an entry gets in on the first run that sees it or not at all; and an
-- entry that would raise the archive's newest timestamp always gets in.
WITH runs AS (
  SELECT unnest([
    '2024-04-05 10:00:00+00', '2024-04-05 11:00:00+00', '2024-04-16 07:00:00+00',
    '2024-04-16 08:00:00+00', '2024-05-01 06:00:00+00'
  ])::TIMESTAMPTZ AS run_time
), seen AS (
  SELECT *, (SELECT min(run_time) FROM runs WHERE run_time >= receive_timestamp) AS run_time
  FROM {{first_deliveries}}
), marks AS (
  SELECT run_time, greatest(
    (SELECT max(timestamp) FROM log_archive),
    (SELECT max(timestamp) FROM seen WHERE seen.run_time < runs.run_time),
    to_timestamp(0)
  ) AS newest
  FROM runs
)
SELECT log_name, timestamp, insert_id, run_time, receive_timestamp, severity, trace
FROM seen JOIN marks USING (run_time)
WHERE NOT in_archive AND timestamp >= newest - INTERVAL 3 HOUR
