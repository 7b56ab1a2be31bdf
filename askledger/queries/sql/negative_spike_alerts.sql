WITH daily AS (
  SELECT date_trunc('day', timestamp) AS day, count(*) AS labelled, count(*) FILTER (sentiment = '부정') AS negative
  FROM label_rows
  GROUP BY 1
)
SELECT day, labelled, negative / labelled AS negative_share,
  sum(negative) OVER week / sum(labelled) OVER week AS baseline_share,
  (2 * negative * sum(labelled) OVER week > 3 * labelled * sum(negative) OVER week) IS TRUE AS spike
FROM daily
WINDOW week AS (ORDER BY day RANGE BETWEEN INTERVAL 7 DAY PRECEDING AND INTERVAL 1 DAY PRECEDING)
