WITH parsed AS (
  SELECT *,
    CASE WHEN json_valid(json_payload) THEN json_payload::JSON END AS doc,
    json_extract(doc, '$.sanitizationResult.filterResults') AS filters,
    json_extract(filters, '$.rai.raiFilterResult.raiFilterTypeResults') AS harms
  FROM {{entry_families}}
  WHERE starts_with(family, 'guardrail')
)
SELECT log_name, timestamp, insert_id, receive_timestamp, day, client_name,
  family = 'guardrail_user' AS user_traffic,
  CASE WHEN json_valid(resource.labels) THEN json_value(resource.labels, '$.template_id') ->> '$' END AS template_id,
  json_value(doc, '$.operationType') ->> '$' AS operation,
  json_value(doc, '$.sanitizationResult.sanitizationVerdict') ->> '$' AS verdict,
  (doc ->> '$.sanitizationResult.filterMatchState') IS NOT DISTINCT FROM 'MATCH_FOUND' AS match_found,
  (harms ->> '$.dangerous.matchState') IS NOT DISTINCT FROM 'MATCH_FOUND' AS dangerous,
  (harms ->> '$.harassment.matchState') IS NOT DISTINCT FROM 'MATCH_FOUND' AS harassment,
  (harms ->> '$.hate_speech.matchState') IS NOT DISTINCT FROM 'MATCH_FOUND' AS hate_speech,
  (harms ->> '$.sexually_explicit.matchState') IS NOT DISTINCT FROM 'MATCH_FOUND' AS sexually_explicit,
  (filters ->> '$.csam.csamFilterFilterResult.matchState') IS NOT DISTINCT FROM 'MATCH_FOUND' AS csam,
  (filters ->> '$.pi_and_jailbreak.piAndJailbreakFilterResult.matchState') IS NOT DISTINCT FROM 'MATCH_FOUND' AS prompt_injection
FROM parsed
