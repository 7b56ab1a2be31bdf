SELECT threat_type, sum(threat_count)::BIGINT AS n
FROM {{guardrail_threats_long}}
GROUP BY ALL
ORDER BY n DESC, threat_type
