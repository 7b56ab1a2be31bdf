WITH logs AS (FROM log_archive)
SELECT day, log_name,
  count(*) FILTER (family <> 'guardrail_other') AS kept,
  count(*) FILTER (family = 'guardrail_other') AS removed
FROM {{entry_families}}
GROUP BY ALL
