WITH label_times AS (SELECT timestamp, count(*) AS copies FROM label_rows GROUP BY ALL)
SELECT date_trunc('day', timestamp) AS day,
  count(asked.timestamp) AS eligible,
  count(asked.timestamp) FILTER (copies IS NOT NULL) AS labelled,
  eligible - labelled AS missing,
  count(copies) - labelled AS orphans,
  coalesce(sum(copies - 1), 0)::BIGINT AS surplus_rows
FROM {{question_times}} AS asked FULL JOIN label_times USING (timestamp)
GROUP BY 1
