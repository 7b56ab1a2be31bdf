SELECT DISTINCT ON (timestamp) *
FROM content_topics SEMI JOIN {{question_times}} USING (timestamp)
ORDER BY topic NULLS LAST, intent NULLS LAST, sentiment NULLS LAST, day
