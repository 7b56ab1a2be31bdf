"""Train an interpolated modified Kneser-Ney model (Chen and Goodman, 1998) on all trusted text.

Counts are computed from the highest order down. Each distinct n-gram adds one to the continuation
count of its suffix, and adds its own count to the totals of its context. Then

    P(w | h) = (count(h w) - D) / total(h) + backoff(h) * P(w | h without its first word)

with three discounts D per level, estimated from the counts of counts.

Each n-gram has one additive weight: the log of its own backoff plus the log ratio of its
probability to its backed-off probability. A text's log probability is then a sum over its
n-grams, which can be aggregated across any number of shards in any order.

A full weight table would be several times larger than the text. The model therefore stores only
the compressed text and the counts that a shard (see `gram_shards`) cannot derive from its own
n-grams. Each shard's weights are computed from these in the task that uses them.
"""

import math
from collections import defaultdict
from collections.abc import Iterable, Iterator, Mapping
from dataclasses import dataclass
from functools import partial
from itertools import chain, groupby

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from askledger.llm.frames import text_bytes, total_bytes
from askledger.llm.gram_shards import (
    BLANK,
    PACKED_GRAMS_SCHEMA,
    Grams,
    Sharding,
    merged,
    plan_passes,
)
from askledger.llm.shards import per_shard, records, shard_count
from askledger.llm.staging import stored, temporary_store
from askledger.llm.texts import Texts, iter_blocks
from askledger.llm.vocabulary import END, MAX_ORDER, START, gram_keys, gram_words
from askledger.operators.reshaping import union_by_name

# Weights are fixed-point integers at this scale, so sums do not depend on summation order.
UNITS_PER_NAT = 1 << 16

# Discounts for counts of 1, 2 and 3+, used when there is too little text to estimate them.
FALLBACK_DISCOUNTS = (0.5, 1.0, 1.5)

TRUSTED_BYTES_PER_SHARD = 4 << 20
COUNTING_PASSES = 2

# Values of the `kind` column in `LanguageModel.rows`.
_COUNTS, _WORDS, _PAIRS, _CONTEXTS = KINDS = range(4)

_COUNT_OF_COUNTS_DTYPE = np.dtype([("length", "i4"), ("count", "i8"), ("grams", "i8")])
_UNIGRAM_DTYPE = np.dtype([("gram", "i8"), ("count", "i8")])
_BIGRAM_DTYPE = np.dtype(
    [("owner", "i4"), ("pivot", "i8"), ("gram", "i8"), ("count", "i8")]
)
_FOLLOWER_FIELDS = ("once", "twice", "more", "total")
_CONTEXT_DTYPE = np.dtype(
    [
        ("shard", "i4"),
        ("gram", "i8"),
        ("length", "i4"),
        *((name, "i8") for name in _FOLLOWER_FIELDS),
    ]
)
_SHARD_STATS_SCHEMA = """
    shard int,
    times array<struct<length: int, count: bigint, grams: bigint>>,
    words array<struct<gram: bigint, count: bigint>>,
    pairs array<struct<owner: int, pivot: bigint, gram: bigint, count: bigint>>,
    contexts array<struct<shard: int, gram: bigint, length: int,
        once: bigint, twice: bigint, more: bigint, total: bigint>>
"""


@dataclass(frozen=True)
class SmoothingParams:
    """Smoothing parameters shared by all shards.

    `taken` maps each n-gram length to its discounts. `total` is the sum of all unigram counts, and
    `uniform` is the base probability of every word. `split` holds the `count`, `total` and
    `backoff` of each word that is split across shards.
    """

    order: int
    sharding: Sharding
    taken: Mapping[int, tuple[float, ...]]
    total: int
    uniform: float
    split: pd.DataFrame


@dataclass(frozen=True)
class LanguageModel:
    """The trusted `texts`, plus the statistics each `shard` cannot derive from its own n-grams.

    These are the `count` of its unigrams (`words`) and of bigrams that start with a split word
    (`pairs`), and the `backoff` of n-grams that act as `contexts`. Counts and totals of one are
    implicit, including in `vocabulary`. `edge_weight` is added to every text to account for its
    start and end boundaries.
    """

    smoothing: SmoothingParams
    texts: DataFrame
    size: int
    vocabulary: DataFrame
    words: DataFrame
    pairs: DataFrame
    contexts: DataFrame
    edge_weight: int

    @property
    def order(self) -> int:
        return self.smoothing.order

    @property
    def base_log_probability(self) -> float:
        return math.log(self.smoothing.uniform)

    def commonest(self, n: int) -> Grams:
        """Return the top `n` words by count."""
        top = self.vocabulary.orderBy(F.desc("count"), "gram").limit(n).toArrow()
        return Grams([top["gram"].to_numpy()], top["count"].to_numpy())

    def rows(self, wanted: range, common_words: Grams) -> DataFrame:
        """Return the `ShardWeights` input for the `wanted` shards, assuming each has `common_words`."""
        words = self.words
        if len(common_words):
            words = words.where(F.col("count") <= int(common_words.numbers.min()))
        tables = {_WORDS: words, _PAIRS: self.pairs, _CONTEXTS: self.contexts}
        tables[_COUNTS] = _build_gram_counts(
            self.texts, self.order, self.smoothing.sharding, wanted
        )
        rows = union_by_name(
            table.withColumn("kind", F.lit(kind)) for kind, table in tables.items()
        )
        return rows.where(F.col("shard").between(wanted[0], wanted[-1]))


def train_language_model(
    trusted: DataFrame, order: int = 3, *, prune: bool = False
) -> LanguageModel:
    """Train a word n-gram model on the `text` column, skipping nulls and counting duplicate rows.

    The model includes every word and n-gram in the text, so only unseen words are unknown. With
    `prune`, bigrams and longer n-grams with a count of one give their probability mass to the
    backoff, which changes perplexities. With no text, all words are equally likely.
    """
    if not 1 <= order <= MAX_ORDER:
        raise ValueError(f"order must be from 1 to {MAX_ORDER}")
    spark = trusted.sparkSession
    texts = stored(trusted.select(text_bytes().alias("text")).dropna())
    n_bytes = total_bytes(texts)
    count_sum = F.sum("count").alias("count")
    n_shards = shard_count(spark, n_bytes, TRUSTED_BYTES_PER_SHARD)
    sharding = Sharding.for_text(texts, n_bytes, order, n_shards)
    compute_stats = partial(_compute_shard_stats, order, sharding)
    with temporary_store(spark) as store:
        shard_stats = union_by_name(
            store(
                per_shard(
                    _build_gram_counts(texts, order, sharding, shard_ids),
                    len(shard_ids),
                    compute_stats,
                    _SHARD_STATS_SCHEMA,
                )
            )
            for shard_ids in plan_passes(
                np.full(n_shards, n_bytes / n_shards), COUNTING_PASSES
            )
        )
        partial_bigrams = shard_stats.select("shard", F.inline("pairs"))
        bigrams = store(
            partial_bigrams.groupBy(F.col("owner").alias("shard"), "pivot", "gram").agg(
                count_sum
            )
        )
        words = shard_stats.select("shard", F.inline("words"))
        words = words.union(bigrams.select("shard", "gram", F.lit(1)))
        vocabulary = store(
            words.where(F.col("count") > 0).groupBy("gram").agg(count_sum)
        )
        discounts_by_length = _estimate_discounts(
            shard_stats, bigrams, vocabulary, order, prune
        )
        smoothing, end_count = _build_smoothing_params(
            order, sharding, discounts_by_length, bigrams, vocabulary
        )

        vocabulary = stored(vocabulary.where(F.col("count") > 1))
        words = stored(words.drop("count").join(vocabulary, "gram"))
        non_owner_bigrams = partial_bigrams.where(
            F.col("shard") != F.col("owner")
        ).drop("owner", "count")
        bigrams = stored(
            bigrams.unionByName(
                non_owner_bigrams.join(bigrams.drop("shard"), ["pivot", "gram"])
            )
        )
        contexts = stored(
            _with_backoff(shard_stats.select(F.inline("contexts")), discounts_by_length)
        )
    boundary_weight = _boundary_weight(smoothing, contexts, end_count)
    return LanguageModel(
        smoothing, texts, n_bytes, vocabulary, words, bigrams, contexts, boundary_weight
    )


def discounts(counts_of_counts: Mapping[int, int]) -> tuple[float, ...]:
    """Estimate the discounts for counts of 1, 2 and 3+ from how many n-grams have counts 1 to 4."""
    n = [counts_of_counts.get(count, 0) for count in range(5)]
    if not all(n[1:]):
        return FALLBACK_DISCOUNTS
    ratio = n[1] / (n[1] + 2 * n[2])
    estimates = tuple(k - (k + 1) * ratio * n[k + 1] / n[k] for k in (1, 2, 3))
    return estimates if min(estimates) > 0 else FALLBACK_DISCOUNTS


class ShardWeights:
    """Weight lookup tables for one shard, built from its `LanguageModel.rows`.

    Each input batch must contain a single `kind`, and batches must be ordered by `kind`.
    """

    def __init__(
        self,
        smoothing: SmoothingParams,
        common_words: Grams,
        batches: Iterable[pa.RecordBatch],
    ) -> None:
        order = smoothing.order
        discounts_by_length = smoothing.taken
        split_words = smoothing.split
        self._sharding = smoothing.sharding
        levels = {order: merged([], order)}
        suffix_ids = {}
        batches_by_kind = defaultdict(list)
        for kind, kind_batches in groupby(
            batches, lambda batch: batch["kind"][0].as_py()
        ):
            if kind == _COUNTS:
                levels[order] = merged(
                    (Grams.of(batch, order) for batch in kind_batches), order
                )
            else:
                batches_by_kind[kind] = list(kind_batches)
        for length in range(order, 2, -1):
            levels[length - 1], suffix_ids[length] = Grams.once(
                levels[length].words[1:]
            ).summed()
        if order > 1:
            local_bigrams = Grams(
                levels[2].words, levels[2].numbers * ~self._sharding.is_split(levels[2])
            )
            *words, counts = _concat_columns(
                batches_by_kind[_PAIRS], "pivot", "gram", "count"
            )
            levels[2], _ = Grams.joined([local_bigrams, Grams(words, counts)]).summed()

        lowest_level = levels[min(order, 2)]
        index = pd.Index(
            pd.unique(np.concatenate([split_words.index, *lowest_level.words]))
        )
        counts = (index != START).astype(np.int64)
        backoff = np.ones(len(index))
        _assign_by_gram(counts, index, common_words.pivots, common_words.numbers)
        _assign_by_gram(
            counts, index, *_concat_columns(batches_by_kind[_WORDS], "gram", "count")
        )
        counts[: len(split_words)] = split_words["count"]
        discounted_prob = (
            _apply_discounts(counts, discounts_by_length[1]) / smoothing.total
        )
        backoff_prob = smoothing.uniform
        if order > 1:
            context_ids, suffix_ids[2] = (
                index.get_indexer(words) for words in lowest_level.words
            )
            total, backoff = _local_total_and_backoff(
                context_ids, lowest_level.numbers, discounts_by_length[2], len(index)
            )
            total[: len(split_words)], backoff[: len(split_words)] = (
                split_words["total"],
                split_words["backoff"],
            )
        self._tables = [
            (
                index,
                np.append(_compute_weights(discounted_prob / backoff_prob, backoff), 0),
            )
        ]

        for length in range(2, order + 1):
            level = levels[length]
            lower_order_prob = (discounted_prob + backoff_prob)[suffix_ids[length]]
            if length > 2:
                context_ids, _ = pd.factorize(gram_keys(level.words[:-1]))
                total, backoff = _local_total_and_backoff(
                    context_ids, level.numbers, discounts_by_length[length]
                )
            discounted_prob = (
                _apply_discounts(level.numbers, discounts_by_length[length])
                / total[context_ids]
            )
            backoff_prob = backoff[context_ids] * lower_order_prob
            index, context_backoff = pd.Index(gram_keys(level.words)), 1.0
            if length < order:
                context_backoff = np.where(
                    level.words[-1] == END, 1.0, discounts_by_length[length + 1][0]
                )
                _assign_by_gram(
                    context_backoff,
                    index,
                    *_concat_columns(batches_by_kind[_CONTEXTS], "gram", "backoff"),
                )
            self._tables.append(
                (
                    index,
                    np.append(
                        _compute_weights(
                            discounted_prob / backoff_prob, context_backoff
                        ),
                        0,
                    ),
                )
            )

    def of(self, grams: Grams) -> tuple[np.ndarray, np.ndarray]:
        """Return each n-gram's summed pivot and suffix weights, and whether it counts as a token.

        Only suffixes of two or more words are summed. If the pivot is split across shards, the
        pivot weight, final bigram weight and token count are attributed to a second n-gram whose
        leading words are `BLANK`.
        """
        order = len(grams.words)
        keys = [
            grams.pivots,
            *(gram_keys(grams.words[-n:]) for n in range(2, order + 1)),
        ]
        weights = [
            table[index.get_indexer(key)]
            for (index, table), key in zip(self._tables, keys)
        ]
        is_token = (
            ~self._sharding.is_split(grams) | (grams.words[0] == BLANK) | (order <= 2)
        )
        return sum(weights[:2]) * is_token + sum(weights[2:]), is_token


def _build_gram_counts(
    texts: DataFrame, order: int, sharding: Sharding, wanted: range
) -> DataFrame:
    return texts.mapInArrow(
        partial(_count_grams, order, sharding, wanted), PACKED_GRAMS_SCHEMA
    )


def _count_grams(
    order: int, sharding: Sharding, wanted: range, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    gram_blocks = (
        Grams.once(gram_words(Texts.of(block["text"]), order)[0])
        for block in iter_blocks(batches)
    )
    for grams in sharding.within(wanted, gram_blocks):
        yield sharding.rows(grams.summed()[0])


def _compute_shard_stats(
    order: int, sharding: Sharding, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Count a shard's n-grams at each level and emit the statistics needed across shards.

    A bigram with a split pivot has a partial count per shard, and contributes to its last word's
    count only after those are summed. A word emitted with a count of zero means the shard only
    needs to look up its global count.
    """
    first_batch = next(batches)
    level = merged(
        (Grams.of(batch, order) for batch in chain([first_batch], batches)), order
    )
    histograms = [np.empty(0, _COUNT_OF_COUNTS_DTYPE)]
    contexts = [np.empty(0, _CONTEXT_DTYPE)]
    bigrams = np.empty(0, _BIGRAM_DTYPE)
    for _ in range(order, 2, -1):
        histograms.append(_counts_of_counts(level))
        contexts.append(_context_records(level, sharding))
        level, _ = Grams.once(level.words[1:]).summed()
    if order > 1:
        is_unsplit = ~sharding.is_split(level)
        histograms.append(_counts_of_counts(level.where(is_unsplit)))
        partial_bigrams = level.where(~is_unsplit)
        owner, (pivot, word) = sharding.shard_of(partial_bigrams), partial_bigrams.words
        bigrams = records(
            _BIGRAM_DTYPE,
            owner=owner,
            pivot=pivot,
            gram=word,
            count=partial_bigrams.numbers,
        )
        pivots = Grams(level.words[:1], np.zeros(len(level), np.int64))
        level, _ = Grams.joined([pivots, Grams(level.words[1:], is_unsplit)]).summed()
    words = records(_UNIGRAM_DTYPE, gram=level.pivots, count=level.numbers)
    list_arrays = map(
        _to_list_array,
        (np.concatenate(histograms), words, bigrams, np.concatenate(contexts)),
    )
    names = ["shard", "times", "words", "pairs", "contexts"]
    yield pa.record_batch([first_batch["shard"][:1], *list_arrays], names)


def _counts_of_counts(level: Grams) -> np.ndarray:
    histogram = np.bincount(np.minimum(level.numbers, 5), minlength=5)[1:5]
    return records(
        _COUNT_OF_COUNTS_DTYPE,
        count=np.arange(1, 5),
        grams=histogram,
        length=len(level.words),
    )


def _context_records(level: Grams, sharding: Sharding) -> np.ndarray:
    """Return contexts with a total above one, each keyed by the shard that holds it as an n-gram."""
    contexts, context_ids = Grams(level.words[:-1], level.numbers).summed()
    follower_counts = dict(
        zip(_FOLLOWER_FIELDS, _count_followers(context_ids, level.numbers))
    )
    shard = sharding.shard_of(contexts)
    gram = gram_keys(contexts.words)
    context_stats = records(
        _CONTEXT_DTYPE,
        shard=shard,
        gram=gram,
        length=len(level.words),
        **follower_counts,
    )
    return context_stats[contexts.numbers > 1]


def _to_list_array(rows: np.ndarray) -> pa.Array:
    """Convert a NumPy structured array to an Arrow array holding a single list of structs."""
    names = list(rows.dtype.names)
    structs = pa.StructArray.from_arrays(
        [np.ascontiguousarray(rows[n]) for n in names], names
    )
    return pa.ListArray.from_arrays([0, len(rows)], structs)


def _estimate_discounts(
    shard_stats: DataFrame,
    bigrams: DataFrame,
    vocabulary: DataFrame,
    order: int,
    prune: bool,
) -> dict[int, tuple[float, ...]]:
    histogram = (
        shard_stats.select(F.inline("times"))
        .union(bigrams.select(F.lit(2), "count", F.lit(1)))
        .union(vocabulary.select(F.lit(1), "count", F.lit(1)))
        .where(F.col("count") < 5)
        .groupBy("length", "count")
        .sum("grams")
        .collect()
    )
    discounts_by_length = {}
    for length in range(1, order + 1):
        d1, d2, d3_plus = discounts(
            {count: n for gram_length, count, n in histogram if gram_length == length}
        )
        discounts_by_length[length] = (1.0 if prune and length > 1 else d1, d2, d3_plus)
    return discounts_by_length


def _build_smoothing_params(
    order: int,
    sharding: Sharding,
    discounts_by_length: Mapping[int, tuple[float, ...]],
    bigrams: DataFrame,
    vocabulary: DataFrame,
) -> tuple[SmoothingParams, int]:
    """Return the smoothing parameters shared by all shards, and the count of the `END` token."""
    vocab_size, total, backoff = vocabulary.agg(
        F.count("*"), *_context_total_and_backoff(discounts_by_length[1])
    ).first()
    # The next token is a vocabulary word, the `END` token, or an unknown word.
    uniform = (backoff or 1.0) / (max(vocab_size, 1) + 1)
    counts = dict(
        vocabulary.where(F.col("gram").isin(END, *sharding.split.tolist())).collect()
    )
    pivot_stats = (
        bigrams.groupBy("pivot")
        .agg(*_context_total_and_backoff(discounts_by_length[2]))
        .collect()
        if order > 1
        else []
    )
    split_words = pd.DataFrame(
        [(counts.get(word, 0), *context_stats) for word, *context_stats in pivot_stats],
        np.array([row["pivot"] for row in pivot_stats], np.int64),
        ["count", "total", "backoff"],
    )
    return SmoothingParams(
        order, sharding, discounts_by_length, total or 1, uniform, split_words
    ), counts.get(END, 0)


def _context_total_and_backoff(
    level_discounts: tuple[float, ...],
) -> tuple[Column, Column]:
    """Return aggregate expressions for a context's `total` follower count and `backoff` weight."""
    count = F.col("count")
    follower_counts = (
        F.count_if(count == 1),
        F.count_if(count == 2),
        F.count_if(count > 2),
    )
    discount_mass = sum(
        n * discount for n, discount in zip(follower_counts, level_discounts)
    )
    return F.sum(count).alias("total"), (discount_mass / F.sum(count)).alias("backoff")


def _with_backoff(
    contexts: DataFrame, discounts_by_length: Mapping[int, tuple[float, ...]]
) -> DataFrame:
    """Compute each context's `backoff`, using the discounts for the `length` of its followers."""
    discount_mass = sum(
        F.col(field) * F.element_at(F.lit(list(field_discounts)), F.col("length"))
        for field, field_discounts in zip(
            _FOLLOWER_FIELDS, zip(*discounts_by_length.values())
        )
    )
    return contexts.select(
        "shard", "gram", (discount_mass / F.col("total")).alias("backoff")
    )


def _boundary_weight(
    smoothing: SmoothingParams, contexts: DataFrame, end_count: int
) -> int:
    """Return the weight no pivot or suffix covers: the `END` unigram and longer `START` contexts."""
    if smoothing.order == 1 or not end_count:
        return 0
    discounted_prob = _apply_discounts(end_count, smoothing.taken[1]) / smoothing.total
    start_backoffs = {
        int(gram_keys([np.array([START])] * length)[0]): smoothing.taken[length + 1][0]
        for length in range(2, smoothing.order)
    }
    start_backoffs.update(
        contexts.where(F.col("gram").isin(list(start_backoffs))).drop("shard").collect()
    )
    start_weight = _compute_weights(0.0, list(start_backoffs.values())).sum()
    return int(
        start_weight + _compute_weights(discounted_prob / smoothing.uniform, 1.0)
    )


def _count_followers(
    context_ids: np.ndarray, counts: np.ndarray, min_length: int = 0
) -> list[np.ndarray]:
    """Return each context's number of followers with counts of 1, 2 and 3+, and their total count."""
    bin_weights = (counts == 1, counts == 2, counts > 2, counts)
    return [np.bincount(context_ids, weights, min_length) for weights in bin_weights]


def _local_total_and_backoff(
    context_ids: np.ndarray,
    counts: np.ndarray,
    level_discounts: tuple[float, ...],
    min_length: int = 0,
) -> tuple[np.ndarray, np.ndarray]:
    """Compute `_context_total_and_backoff` within a shard. The backoff is 1 without followers."""
    *follower_counts, total = _count_followers(context_ids, counts, min_length)
    discount_mass = sum(
        n * discount for n, discount in zip(follower_counts, level_discounts)
    )
    return total, np.divide(
        discount_mass, total, out=np.ones(len(total)), where=total > 0
    )


def _apply_discounts(
    counts: np.ndarray | int, level_discounts: tuple[float, ...]
) -> np.ndarray:
    return counts - np.array([0, *level_discounts])[np.minimum(counts, 3)]


def _compute_weights(
    prob_ratio: np.ndarray | float, backoff: np.ndarray | list[float] | float
) -> np.ndarray:
    """Compute fixed-point log weights for n-grams.

    `prob_ratio` is the discounted probability divided by the backed-off probability, and `backoff`
    is the n-gram's own backoff weight as a context.
    """
    return np.rint((np.log1p(prob_ratio) + np.log(backoff)) * UNITS_PER_NAT).astype(
        np.int64
    )


def _concat_columns(batches: list[pa.RecordBatch], *names: str) -> list[np.ndarray]:
    empty = np.empty(0, np.int64)
    return [
        np.concatenate([empty, *(batch[name].to_numpy() for batch in batches)])
        for name in names
    ]


def _assign_by_gram(
    target: np.ndarray, index: pd.Index, grams: np.ndarray, values: np.ndarray
) -> None:
    """Write `values` into `target` at the `index` positions of `grams`, skipping missing n-grams."""
    positions = index.get_indexer(grams)
    target[positions[positions >= 0]] = values[positions >= 0]
