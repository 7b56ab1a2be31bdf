SELECT day, threat_type, count(*) FILTER (hit) AS threat_count
FROM (
  UNPIVOT {{user_inspections}}
  ON dangerous, harassment, hate_speech, sexually_explicit, csam, prompt_injection
  INTO NAME threat_type VALUE hit
)
GROUP BY ALL
