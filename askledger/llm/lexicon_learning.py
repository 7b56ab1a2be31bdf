"""Learn a toxicity lexicon from labelled documents, in any of the corpus's languages."""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from askledger.llm.arrays import parent_indices, find_runs
from askledger.llm.folding import TextNormalizer
from askledger.llm.frames import text_bytes
from askledger.llm.jaccard_join import similarity_classes
from askledger.llm.staging import Materializer, temporary_store
from askledger.llm.texts import Texts, Words, iter_blocks
from askledger.llm.toxicity import (
    NORMALIZATION_BLOCK_BYTES,
    STARTER_LEXICON,
    Lexicon,
    find_terms,
    logistic,
)
from askledger.operators.reshaping import broadcast_if_small

STEM_LENGTHS = (4, 5, 6, 7)

# Critical value of the G-test at p = 0.001.
_CHI_SQUARED_THRESHOLD = 10.83
_MIN_ODDS_RATIO = 5
_MIN_EXCEPTION_SUPPORT = 3
# A stem is dropped if a longer term covers at least this fraction of its toxic documents.
_STEM_COVERAGE_THRESHOLD = 0.8

# L2 penalty on a weight's distance from its prior, and L1 penalty on the weight of a new term.
_PRIOR_REGULARIZATION = 0.05
_NEW_TERM_PENALTY = 0.5
_DESCENT_ITERATIONS = 40
_COUNT_BLOCK_BYTES = 4 << 20


def learn_lexicon(
    documents: DataFrame,
    labels: DataFrame,
    initial_lexicon: Lexicon = STARTER_LEXICON,
    max_examples: int = 100_000,
) -> Lexicon:
    """Extend and reweight `initial_lexicon` to predict `labels.toxic` from a document's full text.

    Training uses at most `max_examples` labelled documents, sampled by a hash of their id.
    Exact and near-duplicates with the same label form one example with the union of their words.
    A weight is fitted for every significant term, and every exception phrase with enough support
    is added. Null labels are ignored, and a document is toxic if any of its labels is.
    `initial_lexicon` is returned unchanged unless there are both toxic and clean examples.
    """
    sampled_labels = (
        labels.where(F.col("toxic").isNotNull() & F.col("doc_id").isNotNull())
        .groupBy("doc_id")
        .agg(F.max(F.col("toxic").cast("boolean")).alias("toxic"))
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(max_examples)
    )
    with temporary_store(documents.sparkSession) as materialize:
        labelled = materialize(
            documents.select("doc_id", text_bytes().alias("text"))
            .join(F.broadcast(sampled_labels), "doc_id")
            .select("toxic", "text", F.xxhash64("doc_id").alias("document"))
            .withColumn("doc_id", F.monotonically_increasing_id())
        )
        if labelled.select("toxic").distinct().count() < 2:
            return initial_lexicon
        examples = _assign_example_ids(labelled, materialize)
        class_counts = dict(
            examples.groupBy("toxic").agg(F.count_distinct("example")).collect()
        )
        normalize = TextNormalizer().fold
        initial_weights = {
            normalize(term) + "*" * term.endswith("*"): w
            for term, w in initial_lexicon.weights.items()
        }
        prior_weights = (
            dict.fromkeys(_select_discriminative_terms(examples, materialize), 0.0)
            | initial_weights
        )
        new_exceptions = _find_exception_phrases(
            examples, Lexicon(prior_weights, initial_lexicon.exceptions)
        )
        candidates = Lexicon(
            prior_weights,
            (*initial_lexicon.exceptions, *new_exceptions),
            initial_lexicon.base,
        )
        return _fit_weights(examples, class_counts, candidates)


def _assign_example_ids(labelled: DataFrame, materialize: Materializer) -> DataFrame:
    """Add each row's `example` id, and a `shared` flag for examples with multiple rows."""
    clustered = materialize(
        similarity_classes(labelled).select("doc_id", "document", "class_id", "toxic")
    )
    duplicate_groups = materialize(
        clustered.groupBy("class_id", "toxic").agg(
            F.min("document").alias("example"), F.count("*").alias("rows")
        )
    )
    shared_flags = materialize(
        duplicate_groups.groupBy("example").agg((F.sum("rows") > 1).alias("shared"))
    )
    assignments = materialize(
        clustered.join(broadcast_if_small(duplicate_groups), ["class_id", "toxic"])
        .join(F.broadcast(shared_flags), "example")
        .select("doc_id", "example", "shared")
    )
    return labelled.join(broadcast_if_small(assignments), "doc_id")


def _select_discriminative_terms(
    examples: DataFrame, materialize: Materializer
) -> list[str]:
    """Return words and stems significantly more frequent in toxic examples, highest G first."""
    sum_exprs = [F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean")]
    schema = "word string, toxic bigint, clean bigint"
    unshared_counts = examples.where("NOT shared").mapInArrow(_count_words, schema)
    shared_counts = examples.where("shared").mapInArrow(
        _count_words_by_example, f"{schema}, example bigint"
    )
    word_counts = materialize(
        unshared_counts.union(shared_counts.distinct().drop("example"))
        .groupBy("word")
        .agg(*sum_exprs)
    )
    total_toxic, total_clean = word_counts.agg(*sum_exprs).first()
    if not total_toxic or not total_clean:
        return []
    stems = [
        F.when(
            F.length("word") >= length,
            F.concat(F.left("word", F.lit(length)), F.lit("*")),
        )
        for length in STEM_LENGTHS
    ]
    toxic, clean = F.col("toxic"), F.col("clean")

    def g_test_component(observed: Column, class_total: int) -> Column:
        expected = (toxic + clean) * (class_total / (total_toxic + total_clean))
        return F.coalesce(observed * F.log(observed / expected), F.lit(0))

    terms = (
        word_counts.withColumn("word", F.explode(F.array_compact(F.array(*stems))))
        .groupBy("word")
        .agg(*sum_exprs)
        .union(word_counts)
        .where(toxic / total_toxic >= _MIN_ODDS_RATIO * clean / total_clean)
        .withColumn(
            "statistic",
            2
            * (
                g_test_component(toxic, total_toxic)
                + g_test_component(clean, total_clean)
            ),
        )
        .where(F.col("statistic") >= _CHI_SQUARED_THRESHOLD)
    )
    ranked = sorted(terms.collect(), key=lambda row: (-row["statistic"], row["word"]))
    return _drop_redundant_stems({row["word"]: row["toxic"] for row in ranked})


def _drop_redundant_stems(toxic_doc_counts: dict[str, int]) -> list[str]:
    """Drop stems whose toxic documents are mostly covered by a longer term.

    For example, if `pathetic` covers the matches of `path*`, the stem only adds false positives.
    """
    redundant_stems = {
        stem
        for term, doc_count in toxic_doc_counts.items()
        for stem in (term.removesuffix("*")[:length] + "*" for length in STEM_LENGTHS)
        if stem != term
        and doc_count >= _STEM_COVERAGE_THRESHOLD * toxic_doc_counts.get(stem, 0)
    }
    return [term for term in toxic_doc_counts if term not in redundant_stems]


def _distinct_words(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[pa.RecordBatch, pa.Array, np.ndarray, np.ndarray]]:
    """Yield each block, its normalized vocabulary, and its distinct (example, word) pairs.

    The pairs are two parallel index arrays: the example's first row in the block, and the word's
    position in the vocabulary.
    """
    normalizer = TextNormalizer()
    for block in iter_blocks(batches, _COUNT_BLOCK_BYTES):
        chunks = (
            Texts.of(chunk["text"]).decoded()
            for chunk in iter_blocks([block], NORMALIZATION_BLOCK_BYTES)
        )
        normalized = "".join(normalizer.fold_all(texts)[0] for texts in chunks)
        words = Words(Texts.of(pa.array(normalized.split("\n")[:-1])))
        encoded = words.as_texts().to_arrow().dictionary_encode()
        _, first_rows, example_indices = np.unique(
            block["example"], return_index=True, return_inverse=True
        )
        pairs = np.sort(
            first_rows[example_indices][parent_indices(words.counts)] << 32
            | encoded.indices.to_numpy()
        )
        yield block, encoded.dictionary.cast(pa.string()), *np.divmod(
            pairs[find_runs(pairs)[0]], 1 << 32
        )


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Count the toxic and clean examples containing each normalized word, per block."""
    for block, words, row_indices, word_indices in _distinct_words(batches):
        is_toxic = block["toxic"].to_numpy(zero_copy_only=False)[row_indices]
        yield pa.record_batch(
            {
                "word": words,
                "toxic": np.bincount(word_indices[is_toxic], minlength=len(words)),
                "clean": np.bincount(word_indices[~is_toxic], minlength=len(words)),
            }
        )


def _count_words_by_example(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Like `_count_words`, but per example, so examples that span blocks can be deduplicated."""
    for block, words, row_indices, word_indices in _distinct_words(batches):
        toxic = (
            block["toxic"].to_numpy(zero_copy_only=False)[row_indices].astype(np.int64)
        )
        example_ids = block["example"].take(row_indices)
        yield pa.record_batch(
            {
                "word": words.take(word_indices),
                "toxic": toxic,
                "clean": 1 - toxic,
                "example": example_ids,
            }
        )


def _find_exception_phrases(examples: DataFrame, lexicon: Lexicon) -> list[str]:
    """Find phrases (a term plus an adjacent word) in several clean examples and no toxic ones."""
    schema = "phrase string, example bigint, toxic boolean"
    phrases = (
        examples.mapInArrow(partial(_extract_neighbour_phrases, lexicon), schema)
        .groupBy("phrase")
        .agg(
            F.count_distinct("example").alias("examples"), F.max("toxic").alias("toxic")
        )
        .where(~F.col("toxic") & (F.col("examples") >= _MIN_EXCEPTION_SUPPORT))
    )
    return sorted(row["phrase"] for row in phrases.select("phrase").collect())


def _extract_neighbour_phrases(
    lexicon: Lexicon, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for block, matches in find_terms(lexicon, batches):
        text, row_phrases = matches.folded, set()
        for row_index, start, end in zip(
            matches.owner.tolist(), matches.start, matches.end
        ):
            end = text.find(" ", end - 1)
            if start and text[start - 1] != "\n":
                row_phrases.add((row_index, text[text.rfind(" ", 0, start) + 1 : end]))
            if text[end + 1] != "\n":
                row_phrases.add((row_index, text[start + 1 : text.find(" ", end + 1)]))
        row_indices = pa.array([row_index for row_index, _ in row_phrases], pa.int64())
        yield pa.record_batch(
            {
                "phrase": pa.array([phrase for _, phrase in row_phrases], pa.string()),
                "example": block["example"].take(row_indices),
                "toxic": block["toxic"].take(row_indices),
            }
        )


def _fit_weights(
    examples: DataFrame, class_counts: dict[bool, int], prior: Lexicon
) -> Lexicon:
    """Fit a logistic regression with non-negative weights by coordinate descent.

    New terms have an L1 penalty, so a word that merely co-occurs with toxic terms, for example in
    many duplicates of one toxic document, gets zero weight.
    """
    schema = "example bigint, toxic boolean, term bigint, exposure double"
    features = examples.mapInArrow(partial(_extract_features, prior), schema)
    # An example can have any number of rows, so aggregate before collecting to the driver.
    features = features.groupBy("term", "example", "toxic").agg(
        F.max("exposure").alias("exposure")
    )
    table = features.toArrow().sort_by(
        [("term", "ascending"), ("example", "ascending")]
    )
    term_ids = table["term"].to_numpy()
    exposure = table["exposure"].to_numpy()
    _, first_rows, example_indices = np.unique(
        table["example"], return_index=True, return_inverse=True
    )
    # Two extra weighted rows represent the toxic and the clean examples with no matching terms.
    labels = table["toxic"].to_numpy()[first_rows]
    unmatched_counts = [
        class_counts[True] - labels.sum(),
        class_counts[False] - (~labels).sum(),
    ]
    labels, sample_weights = np.append(labels, [1, 0]), np.append(
        np.ones(len(first_rows)), unmatched_counts
    )
    log_odds = np.full(len(labels), prior.base, float)

    def newton_step(
        rows: np.ndarray | slice, values: np.ndarray | int, penalty: float
    ) -> float:
        probs = logistic(log_odds[rows])
        gradient = (
            sample_weights[rows] * values * (labels[rows] - probs)
        ).sum() - penalty
        hessian = (
            sample_weights[rows] * values**2 * probs * (1 - probs)
        ).sum() + _PRIOR_REGULARIZATION
        return min(max(gradient / hessian, -0.5), 0.5)

    prior_weights = list(prior.weights.values())
    weights = prior_weights.copy()
    intercept = prior.base
    for _ in range(_DESCENT_ITERATIONS):
        for start, length in zip(*find_runs(term_ids)):
            term_id, rows, values = (
                term_ids[start],
                example_indices[start:][:length],
                exposure[start:][:length],
            )
            penalty = _PRIOR_REGULARIZATION * (
                weights[term_id] - prior_weights[term_id]
            )
            penalty += 0 if prior_weights[term_id] else _NEW_TERM_PENALTY
            step = max(newton_step(rows, values, penalty), -weights[term_id])
            weights[term_id] += step
            log_odds[rows] += step * values
        step = newton_step(
            slice(None), 1, _PRIOR_REGULARIZATION * (intercept - prior.base)
        )
        intercept += step
        log_odds += step
    # Offset the intercept change so that prior terms unseen in training keep their original score.
    for term_id in set(np.flatnonzero(prior_weights)) - set(term_ids):
        weights[term_id] = max(weights[term_id] + prior.base - intercept, 0)
    learned_weights = {
        term: w for term, w in zip(prior.weights, np.round(weights, 3).tolist()) if w
    }
    return Lexicon(learned_weights, prior.exceptions, round(float(intercept), 3))


def _extract_features(
    lexicon: Lexicon, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for block, matches in find_terms(lexicon, batches):
        pairs, counts = np.unique(
            matches.owner << 32 | matches.term, return_counts=True
        )
        row_indices, term_ids = np.divmod(pairs, 1 << 32)
        yield pa.record_batch(
            {
                "example": block["example"].take(row_indices),
                "toxic": block["toxic"].take(row_indices),
                "term": term_ids,
                "exposure": counts * matches.exposure[row_indices],
            }
        )
