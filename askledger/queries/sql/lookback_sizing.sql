WITH seen AS (
  SELECT day, timestamp, date_trunc('hour', receive_timestamp - INTERVAL 1 MICROSECOND) + INTERVAL 1 HOUR AS run
  FROM {{first_deliveries}}
), runs AS (
  SELECT run, max(timestamp) AS newest FROM seen GROUP BY run
), marked AS (
  SELECT *, (SELECT max(newest) FROM runs WHERE runs.run < seen.run) AS mark FROM seen
)
SELECT lookback_hours, day, count(*) AS entries,
  count(*) FILTER (timestamp < mark - to_hours(lookback_hours)) AS lost
FROM (SELECT *, unnest([0, 3, 48])::BIGINT AS lookback_hours FROM marked)
GROUP BY ALL
