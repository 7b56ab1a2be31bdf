SELECT source, count(*) AS citations FROM (SELECT unnest(sources) AS source FROM {{typed_calls}}) GROUP BY ALL
