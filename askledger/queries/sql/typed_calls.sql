WITH parsed AS (
  SELECT *, CASE WHEN json_valid(json_payload) THEN json_payload::JSON END AS doc
  FROM logs
  WHERE ends_with(log_name, 'user_activity')
), pieces AS (
  SELECT *,
    json_extract(doc, '$.request.query.parts[*].text') AS parts,
    json_extract(doc, '$.response.answer.replies[*].groundedContent.content.text') AS plain_texts,
    json_extract(doc, '$.response.answer.replies[*].groundedContent.textGroundingMetadata.segments[*]') AS segments,
    coalesce(json_extract(doc, '$.response.answer.replies[*].groundedContent.textGroundingMetadata.references[*]'), []) AS citations,
    coalesce(json_extract(doc, '$.request.agentsSpec.agentSpecs[*]'), []) AS agents,
    nullif(regexp_extract(json_value(doc, '$.logMetadata.name') ->> '$', '/engines/([^/]+)', 1), '') AS named_engine,
    nullif(regexp_extract(json_value(doc, '$.request.userEvent.engine') ->> '$', '/engines/([^/]+)', 1), '') AS page_engine_id
  FROM parsed
)
SELECT log_name, timestamp, insert_id, receive_timestamp, severity, trace,
  date_trunc('day', timestamp) AS day,
  coalesce(severity IN ('ERROR', 'CRITICAL', 'ALERT', 'EMERGENCY'), false) AS failed,
  doc IS NOT NULL AS readable,
  json_value(doc, '$.userIamPrincipal') ->> '$' AS user_id,
  json_value(doc, '$.logMetadata.methodName') ->> '$' AS method,
  method IN ('Search', 'StreamAssist') AS is_query,
  method = 'StreamAssist' AS is_turn,
  coalesce(named_engine, page_engine_id) AS engine_id,
  json_value(doc, '$.response.answer.state') ->> '$' AS state,
  json_value(doc, '$.request.query') ->> '$' AS query_text,
  list_aggregate([json_value(part, '$') ->> '$' FOR part IN parts], 'string_agg', chr(10)) AS question_text,
  coalesce(
    list_aggregate([
      segment.text FOR segment IN list_sort([
        {
          'start': coalesce(try_cast(regexp_extract(s ->> 'startIndex', '^[+-]?[0-9]+$') AS BIGINT), '-inf'::DOUBLE),
          'position': i,
          'text': json_value(s, '$.text') ->> '$'
        } FOR s, i IN segments
      ])
    ], 'string_agg', ''),
    list_max([json_value(plain, '$') ->> '$' FOR plain IN plain_texts])
  ) AS answer_text,
  [json_value(agent, '$.agentId') ->> '$' FOR agent IN agents] AS agent_ids,
  [
    coalesce(
      nullif(json_value(c, '$.documentMetadata.domain') ->> '$', ''),
      nullif(
        (json_value(c, '$.documentMetadata.uri') ->> '$')
          .regexp_replace('^([A-Za-z][A-Za-z0-9+.-]*:)?//', '')
          .regexp_replace('(?s)[/?#].*', '')
          .regexp_replace('(?s)^.*@', '')
          .regexp_replace(':[0-9]*$', ''),
        ''),
      '(unknown)'
    ) FOR c IN citations
  ] AS sources,
  len(citations) AS source_count,
  page_engine_id,
  json_value(doc, '$.request.userEvent.agentspaceInfo.agentInfo.agentId') ->> '$' AS page_agent_id,
  json_value(doc, '$.request.userEvent.agentspaceInfo.agentspacePageType') ->> '$' AS page_type
FROM pieces
