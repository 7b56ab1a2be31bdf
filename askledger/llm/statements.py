"""DuckDB reference queries that the tests use to validate the output of three reports."""

BENCHMARK_CONTAMINATION_SQL = r"""
WITH texts AS (
  SELECT doc_id, NULL AS item_id, text FROM documents
  UNION ALL SELECT NULL, item_id::VARCHAR, text FROM benchmark
), worded AS (
  SELECT doc_id, item_id, regexp_extract_all(
    translate(ifnull(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
    '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
  FROM texts
), widths AS (
  SELECT DISTINCT least(len(words), 10) AS width FROM worded WHERE doc_id IS NULL AND len(words) > 0
), windows AS (
  SELECT doc_id, item_id, width, unnest(range(1, len(words) - width + 2)) AS first,
    unnest([array_to_string(words[n:n + width - 1], ' ') FOR n IN range(1, len(words) - width + 2)])
      AS phrase
  FROM worded JOIN widths ON doc_id IS NOT NULL OR width = least(len(words), 10)
), hits AS (
  SELECT found.doc_id, list_unique(flatten(list(range(found.first, found.first + width)))) AS n_hit,
    list_sort(list_distinct(list(item.item_id))) AS items
  FROM windows AS found JOIN windows AS item USING (phrase, width)
  WHERE found.doc_id IS NOT NULL AND item.doc_id IS NULL
  GROUP BY found.doc_id
)
SELECT doc_id, len(words) AS n_words, ifnull(n_hit, 0)::BIGINT AS n_hit,
  ifnull(len(items), 0) AS n_items, sha256(ifnull(array_to_string(items, ','), '')) AS items_sha256,
  items IS NOT NULL AS contaminated
FROM worded LEFT JOIN hits USING (doc_id)
WHERE doc_id IS NOT NULL
"""

NEAREST_EMBEDDINGS_SQL = """
WITH vectors AS (
  SELECT vec_id, [floor(1024 * x::DOUBLE) FOR x IN embedding] AS vector
  FROM embeddings
  WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)
), scores AS (
  SELECT query.vec_id AS query_id, other.vec_id,
    list_inner_product(query.vector, other.vector)::BIGINT AS score
  FROM vectors AS query JOIN vectors AS other ON other.vec_id <> query.vec_id
  WHERE query.vec_id % 100 = 0
)
SELECT query_id,
  (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id))::INT AS rank,
  vec_id, score
FROM scores
QUALIFY rank <= 10
"""

REPEATED_PASSAGES_SQL = r"""
WITH words AS (
  SELECT doc_id, generate_subscripts(words, 1) AS place, unnest(words) AS word
  FROM (SELECT doc_id, regexp_extract_all(text, '[^\x20\x09-\x0D]+') AS words FROM documents)
), windows AS (
  SELECT *, list(word) OVER ahead AS phrase
  FROM words
  WINDOW ahead AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 12 FOLLOWING)
), judged AS (
  SELECT *, len(phrase) = 13 AND min(doc_id) OVER (PARTITION BY phrase) < doc_id AS seen
  FROM windows
), covered AS (
  SELECT *, bool_or(seen) OVER (PARTITION BY doc_id ORDER BY place ROWS 12 PRECEDING) AS removed
  FROM judged
)
SELECT doc_id, count(word) AS n_words, count(*) FILTER (removed) AS n_removed,
  sha256(ifnull(string_agg(word, ' ' ORDER BY place) FILTER (NOT removed), '')) AS kept_sha256
FROM documents LEFT JOIN covered USING (doc_id)
GROUP BY doc_id
"""
