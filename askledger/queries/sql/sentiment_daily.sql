SELECT day,
  count(*) FILTER (sentiment = '긍정') AS positive,
  count(*) FILTER (sentiment = '중립') AS neutral,
  count(*) FILTER (sentiment = '부정') AS negative,
  (20000 * negative + count(*)) // (2 * count(*)) / 100 AS negative_pct
FROM label_rows
GROUP BY day
