"""Resolve oversized buckets in a similarity join without pairwise comparisons.

Oversized buckets have two causes, each with an exact bound that can be computed in linear time.

*Near-duplicates of one document.* Suppose a *centroid* has `n` n-grams, and two documents are
missing `m1` and `m2` of them and have `x1` and `x2` extra ones. Their Jaccard similarity is at
least `(n - m1 - m2) / (n + x1 + x2)`. Documents for which `(n - 2m) / (n + 2x)` meets the threshold
therefore form a *clique*, in which every pair matches.

*Distinct documents with shared boilerplate.* A document can only share n-grams that are not
exclusive to it. If it has too few of those across all documents in oversized buckets, it is an
*outlier* and matches none of them.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from askledger.llm.arrays import parent_indices, mix_hash64
from askledger.llm.shards import (
    SHUFFLE_BLOCK_SCHEMA,
    partition_records,
    shuffle_and_map,
    records,
    shard_count,
    sum_by_key,
    sum_payloads_by_key,
)
from askledger.llm.tiles import Tile
from askledger.operators.reshaping import union_by_name

GRAMS_PER_SHARD = 1 << 20

# Records are summed by n-gram, so `node` is only valid when document frequency (`holders`) is 1.
_GRAM_FREQUENCY_DTYPE = np.dtype([("gram", "u8"), ("holders", "i8"), ("node", "i8")])


def find_cliques_and_outliers(
    tiles: DataFrame, total_grams: int, threshold: float
) -> DataFrame:
    """Return each `node` that is an outlier (`is_stray`) or belongs to a `clique`.

    `tiles` contains each member of the oversized buckets once, with `total_grams` n-grams overall.
    Each row holds the n-gram `sets` for one `part` of a `home` bucket. A bucket's centroid is
    computed by majority vote over its first part. The clique ID is a content hash of the centroid,
    so near-duplicates spread across buckets with the same centroid form one clique. A poor
    centroid shrinks the clique but never causes false positives.
    """
    samples = tiles.where("part = 0").select("home", F.col("sets").alias("voters"))
    memberships = (
        tiles.join(samples, "home", "left")
        .select("sets", F.coalesce("voters", "sets").alias("voters"))
        .mapInArrow(
            partial(_check_clique_membership, threshold),
            "node bigint, size bigint, clique bigint",
        )
    )
    shards = shard_count(tiles.sparkSession, total_grams, GRAMS_PER_SHARD)
    shuffle_blocks = tiles.select("sets").mapInArrow(
        partial(_emit_gram_frequencies, shards), SHUFFLE_BLOCK_SCHEMA
    )
    exclusive_counts = shuffle_and_map(
        shuffle_blocks, shards, _count_exclusive_grams, "node bigint, private bigint"
    )
    max_overlap = F.max("size") - F.coalesce(F.sum("private"), F.lit(0))
    is_outlier = max_overlap / F.max("size") < threshold
    return (
        union_by_name([memberships, exclusive_counts])
        .groupBy("node")
        .agg(
            is_outlier.alias("is_stray"),
            F.when(~is_outlier, F.max("clique")).alias("clique"),
        )
        .where("is_stray OR clique IS NOT NULL")
    )


def compute_centroid(tile: Tile) -> np.ndarray:
    """Return the n-grams present in more than half of the tile's nodes."""
    return tile.grams[2 * np.bincount(tile.entries) > len(tile.nodes)]


def in_clique(tile: Tile, centroid: np.ndarray, threshold: float) -> np.ndarray:
    """Return a mask of nodes close enough to the centroid that every pair meets the threshold."""
    overlap = np.bincount(
        parent_indices(tile.sizes), np.isin(tile.grams, centroid)[tile.entries]
    )
    missing = len(centroid) - overlap
    extra = tile.sizes - overlap
    return (len(centroid) - 2 * missing) / (len(centroid) + 2 * extra) >= threshold


def _check_clique_membership(
    threshold: float, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for sets, sample_sets in zip(batch["sets"], batch["voters"]):
            tile = Tile.from_row(sets.as_py())
            centroid = compute_centroid(Tile.from_row(sample_sets.as_py()))
            clique_ids = np.full(
                len(tile.nodes), mix_hash64(centroid).view(np.int64).sum()
            )
            clique = pa.array(clique_ids, mask=~in_clique(tile, centroid, threshold))
            yield pa.record_batch(
                {"node": tile.nodes, "size": tile.sizes, "clique": clique}
            )


def _emit_gram_frequencies(
    shards: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in filter(len, batches):
        batch_frequencies = []
        for sets in batch["sets"]:
            tile = Tile.from_row(sets.as_py())
            frequencies = records(
                _GRAM_FREQUENCY_DTYPE,
                gram=tile.grams,
                holders=np.bincount(tile.entries),
            )
            frequencies["node"][tile.entries] = np.repeat(tile.nodes, tile.sizes)
            batch_frequencies.append(frequencies)
        yield partition_records(sum_by_key(np.concatenate(batch_frequencies)), shards)


def _count_exclusive_grams(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    frequencies = sum_payloads_by_key(batches, _GRAM_FREQUENCY_DTYPE)
    nodes, counts = np.unique(
        frequencies["node"][frequencies["holders"] == 1], return_counts=True
    )
    yield pa.record_batch({"node": nodes, "private": counts})
