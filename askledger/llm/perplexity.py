"""Score document quality by perplexity under a language model trained on trusted text.

Documents are joined to the model with a sharded join on the n-gram. The join runs in a few passes,
each writing only one partial sum per document to disk. Heavily queried shards are replicated
across tasks to avoid hot keys, and the counts of the most frequent words, which nearly every shard
needs, are broadcast. These optimizations do not affect the results.
"""

from collections.abc import Iterator
from functools import partial
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from askledger.llm.arrays import lengths_to_offsets, find_runs
from askledger.llm.frames import with_row_ids, total_bytes, unwrap_passthrough
from askledger.llm.gram_shards import (
    BLANK,
    PACKED_GRAMS_SCHEMA,
    Grams,
    plan_passes,
    sample_texts,
)
from askledger.llm.kneser_ney import (
    KINDS,
    UNITS_PER_NAT,
    LanguageModel,
    ShardWeights,
    SmoothingParams,
)
from askledger.llm.shards import (
    SHUFFLE_BLOCK_SCHEMA,
    broadcast,
    partition_records,
    shuffle_and_map,
    per_shard,
    records,
    sum_payloads_by_key,
)
from askledger.llm.staging import stored, temporary_store
from askledger.llm.texts import Texts, iter_blocks
from askledger.llm.vocabulary import gram_words
from askledger.operators.reshaping import broadcast_if_small, union_by_name

COMMON_GRAMS = 400_000
TEXT_BYTES_PER_SHARD = 32 << 20
SCORING_PASSES = 5

# Quantiles are computed exactly on log perplexities rounded down to this many steps per nat.
_STEPS_PER_NAT = 1000
_RECORDS_PER_FLUSH = 1 << 19

_SCORE_SUM_DTYPE = np.dtype([("row_id", "i8"), ("weight", "i8"), ("n_tokens", "i4")])
# The `kind` of document lookup rows, which sort after the model rows.
_LOOKUP_KIND = len(KINDS)


def classify_quality(
    documents: DataFrame, model: LanguageModel, keep: float = 0.9
) -> DataFrame:
    """Add `n_tokens`, `perplexity`, its `percentile` within `lang`, and a `keep` flag.

    The percentile is the fraction of rows in the same language with a lower perplexity, compared
    at a relative precision of 0.1%. A row is kept if its percentile is below `keep`, so tied rows
    get the same flag. Rows with a null `lang` form their own group.

    The full text is scored, and the end of a text counts as one token. A null text or one without
    words has a null perplexity and percentile and is not kept. Each row is a separate document,
    regardless of its id. All columns pass through, but output columns overwrite existing columns
    of the same name.
    """
    if not 0 <= keep <= 1:
        raise ValueError("keep must be from 0 to 1")
    indexed_docs = with_row_ids(documents)
    languages = indexed_docs.select(
        "row_id", F.struct("carried.lang").alias("language")
    )
    perplexity_bucket = F.floor(F.log("perplexity") * _STEPS_PER_NAT)
    with temporary_store(indexed_docs.sparkSession) as materialize:
        scores = compute_perplexities(indexed_docs.select("row_id", "text"), model)
        scores = materialize(
            scores.join(languages, "row_id").withColumn("step", perplexity_bucket)
        )
        language_window = Window.partitionBy("language")
        lower_count = F.sum("count").over(language_window.orderBy("step")) - F.col(
            "count"
        )
        percentiles = materialize(
            scores.where(F.col("step").isNotNull())
            .groupBy("language", "step")
            .count()
            .withColumn(
                "percentile", lower_count / F.sum("count").over(language_window)
            )
        )
        ranked = scores.join(percentiles, ["language", "step"], "left")
        ranked = stored(ranked.select("row_id", "n_tokens", "perplexity", "percentile"))
    result = indexed_docs.join(broadcast_if_small(ranked), "row_id").withColumns(
        {
            "text": F.col("text").cast("string"),
            "keep": F.coalesce(F.col("percentile") < keep, F.lit(False)),
        }
    )
    return unwrap_passthrough(
        result, "text", "n_tokens", "perplexity", "percentile", "keep"
    )


def compute_perplexities(
    texts: DataFrame, model: LanguageModel, common_grams: int = COMMON_GRAMS
) -> DataFrame:
    """Compute `n_tokens` and `perplexity` for each row.

    `texts` must have a unique `row_id` and a binary `text`, and is scanned once per pass.
    """
    texts = texts.select("row_id", "text")
    spark = texts.sparkSession
    common = model.commonest(common_grams)
    shard_bytes = _estimate_shard_bytes(texts, model.smoothing)
    copies = np.maximum(np.ceil(shard_bytes / TEXT_BYTES_PER_SHARD), 1).astype(np.int32)
    score_pass = partial(
        _score_shards, texts, model.smoothing, broadcast(spark, common)
    )
    with temporary_store(spark) as materialize:
        sums = union_by_name(
            materialize(
                score_pass(
                    model.rows(shard_range, common), shard_range, copies[shard_range]
                )
            )
            for shard_range in plan_passes(
                shard_bytes + copies * (model.size / len(copies)), SCORING_PASSES
            )
        )
        sum_exprs = [F.sum(name).alias(name) for name in ("weight", "n_tokens")]
        sums = stored(sums.groupBy("row_id").agg(*sum_exprs))
    weight_per_token = (
        (F.col("weight") + model.edge_weight) / UNITS_PER_NAT / F.col("n_tokens")
    )
    perplexity = F.when(
        F.col("n_tokens") > 1, F.exp(-weight_per_token - model.base_log_probability)
    )
    return sums.select("row_id", "n_tokens", perplexity.alias("perplexity"))


def _estimate_shard_bytes(texts: DataFrame, smoothing: SmoothingParams) -> np.ndarray:
    """Estimate from a sample how many bytes of text each shard will score."""
    total_size = total_bytes(texts)
    shard_lookups = np.zeros(smoothing.sharding.shards)
    count_lookups = partial(_count_lookups, smoothing)
    counts = sample_texts(texts, total_size).mapInArrow(
        count_lookups, "shard bigint, n bigint"
    )
    counts = counts.groupBy("shard").agg(F.sum("n").alias("n")).toArrow()
    shard_lookups[counts["shard"].to_numpy()] = counts["n"].to_numpy()
    return shard_lookups * total_size / max(shard_lookups.sum(), 1)


def _score_shards(
    texts: DataFrame,
    smoothing: SmoothingParams,
    common: Broadcast,
    model_rows: DataFrame,
    wanted: range,
    copies: np.ndarray,
) -> DataFrame:
    """Sum each text's `weight` and `n_tokens` over the `wanted` shards.

    `copies` gives the number of replicas of each shard, with one task per replica.
    """
    task_offsets = lengths_to_offsets(copies).astype(np.int32)
    shard_tasks = {
        "shard": np.array(wanted, np.int32),
        "first": task_offsets[:-1],
        "copies": copies,
    }
    shard_tasks = F.broadcast(texts.sparkSession.createDataFrame(pa.table(shard_tasks)))
    lookups = texts.mapInArrow(partial(_ask, smoothing, wanted), PACKED_GRAMS_SCHEMA)
    all_salts = F.explode(F.sequence(F.lit(0), F.col("copies") - 1))
    lookup_salt = F.pmod(F.xxhash64("grams"), F.col("copies")).cast("int")
    salted = union_by_name(
        [
            lookups.join(shard_tasks, "shard").withColumns(
                {"copy": lookup_salt, "kind": F.lit(_LOOKUP_KIND)}
            ),
            model_rows.join(shard_tasks, "shard").withColumn("copy", all_salts),
        ]
    )
    salted = salted.withColumn("shard", F.col("first") + F.col("copy")).drop(
        "first", "copy", "copies"
    )
    n_tasks = int(task_offsets[-1])
    partial_scores = per_shard(
        salted,
        n_tasks,
        partial(_emit_partial_scores, smoothing, common, n_tasks),
        SHUFFLE_BLOCK_SCHEMA,
        "kind",
    )
    return shuffle_and_map(
        partial_scores,
        n_tasks,
        _sum_partial_scores,
        "row_id bigint, weight bigint, n_tokens int",
    )


def _generate_lookups(
    smoothing: SmoothingParams, batches: Iterator[pa.RecordBatch]
) -> Iterator[Grams]:
    """Yield the n-gram ending at each token, and separately its last bigram if its pivot is split."""
    order = smoothing.order
    for block in iter_blocks(batches):
        words, n_tokens = gram_words(Texts.of(block["text"]), order)
        ngrams = Grams(words, np.repeat(block["row_id"].to_numpy(), n_tokens))
        yield ngrams
        if order > 2:
            split_ngrams = ngrams.where(smoothing.sharding.is_split(ngrams))
            padding = [np.full(len(split_ngrams), BLANK)] * (order - 2)
            yield Grams([*padding, *split_ngrams.words[-2:]], split_ngrams.numbers)


def _count_lookups(
    smoothing: SmoothingParams, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for ngrams in _generate_lookups(smoothing, batches):
        shards, counts = np.unique(
            smoothing.sharding.shard_of(ngrams), return_counts=True
        )
        yield pa.record_batch({"shard": shards, "n": counts})


def _ask(
    smoothing: SmoothingParams, wanted: range, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for ngrams in smoothing.sharding.within(
        wanted, _generate_lookups(smoothing, batches)
    ):
        yield smoothing.sharding.rows(ngrams)


def _emit_partial_scores(
    smoothing: SmoothingParams,
    common: Broadcast,
    shards: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    buffer, n_buffered = [], 0
    for sums in _join_shard_weights(smoothing, common.value, batches):
        buffer.append(sums)
        n_buffered += len(sums)
        if n_buffered >= _RECORDS_PER_FLUSH:
            yield partition_records(np.concatenate(buffer), shards)
            buffer, n_buffered = [], 0
    if buffer:
        yield partition_records(np.concatenate(buffer), shards)


def _join_shard_weights(
    smoothing: SmoothingParams, common: Grams, batches: Iterator[pa.RecordBatch]
) -> Iterator[np.ndarray]:
    """Join one shard: load its model rows, which sort first, and stream the lookups against them."""
    slices = (
        batch.slice(start, length)
        for batch in batches
        for start, length in zip(*find_runs(batch["kind"].to_numpy()))
    )
    weights = None
    for is_lookup, group in groupby(
        slices, lambda batch: batch["kind"][0].as_py() == _LOOKUP_KIND
    ):
        weights = weights or ShardWeights(smoothing, common, [] if is_lookup else group)
        for lookups in group:
            ngrams = Grams.of(lookups, smoothing.order)
            starts, _ = find_runs(ngrams.numbers)
            weight, n_tokens = (
                np.add.reduceat(values, starts) for values in weights.of(ngrams)
            )
            yield records(
                _SCORE_SUM_DTYPE,
                row_id=ngrams.numbers[starts],
                weight=weight,
                n_tokens=n_tokens,
            )


def _sum_partial_scores(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    sums = sum_payloads_by_key(batches, _SCORE_SUM_DTYPE)
    yield pa.record_batch({name: sums[name] for name in _SCORE_SUM_DTYPE.names})
