SELECT day, count(*) AS entries,
  count(*) FILTER (in_archive) AS archived,
  count(*) FILTER (NOT in_archive AND in_reach) AS pending,
  count(*) FILTER (NOT in_archive AND NOT in_reach) AS stranded
FROM {{first_deliveries}}
GROUP BY day
