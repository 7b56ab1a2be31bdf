WITH daily AS {{response_latency_daily}}
SELECT max(p95_sec) AS worst_p95_sec, max(day) AS latest_day,
  avg(p95_sec) FILTER (day = (SELECT max(day) FROM daily)) AS latest_p95_sec
FROM daily
