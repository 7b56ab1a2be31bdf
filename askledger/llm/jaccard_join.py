"""Self-join a corpus on the Jaccard similarity of word n-grams, using MinHash LSH banding.

1. Exact duplicates are collapsed into one *node*, which is hashed into one bucket per band.
2. In hot buckets, the similarity bounds in `askledger.llm.crowds` identify cliques, whose links
   only need to be counted, and outliers, which have no links in those buckets.
3. Nodes that share a bucket are grouped into *tiles* of bounded size, with near-duplicates usually
   in the same tile. Two tiles form a candidate pair if they share a bucket, unless they belong to
   the same clique.
4. Candidate pairs are verified against their full n-gram sets. Each task emits only link counts
   and a spanning forest, never all pairs of a large group.
5. The connected components of the forest are the similarity classes.

Each text is shuffled once or twice rather than once per candidate, and bucket sizes are not capped.
Work is quadratic only in the hot bucket members that neither bound resolves, and is distributed
across tasks.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from askledger.llm.components import component_roots
from askledger.llm.crowds import find_cliques_and_outliers
from askledger.llm.frames import with_row_ids, unwrap_passthrough
from askledger.llm.minhash import Banding, word_grams
from askledger.llm.staging import Materializer, stored, temporary_store
from askledger.llm.texts import Texts, iter_blocks
from askledger.llm.tiles import TILE_TYPE, Tile, compare_tiles
from askledger.operators.reshaping import broadcast_if_small, union_by_name

# Target number of n-grams per tile. Each document counts as at least 1/512 of a tile.
TILE_GRAMS = 1 << 18
# A bucket is hot if its members fill more than this many tiles.
HOT_BUCKET_TILES = 4

_TILE_DOCUMENTS = 512
_SIGNATURE_BLOCK_BYTES = 1 << 18
_VERIFIED_GRAMS_PER_TASK = 1 << 25
_SIGNATURE_SCHEMA = (
    "row_id bigint, digest binary, n_grams bigint, buckets array<bigint>"
)


@dataclass(frozen=True)
class SimilarityConfig:
    """Settings for linking texts by the Jaccard similarity of their `width`-word n-gram sets.

    A pair exactly at `threshold` is found with probability `recall`, and more similar pairs with
    higher probability. Pairs below the threshold are never linked.
    """

    width: int = 5
    threshold: float = 0.8
    recall: float = 0.9999
    max_hashes: int = 192

    @property
    def banding(self) -> Banding:
        return Banding.for_recall(self.threshold, self.recall, self.max_hashes)


DEFAULT_SIMILARITY = SimilarityConfig()


def similarity_classes(
    documents: DataFrame,
    config: SimilarityConfig = DEFAULT_SIMILARITY,
    tile_grams: int = TILE_GRAMS,
) -> DataFrame:
    """Add `class_id`, `n_links` and `is_representative` to every row.

    A class is a connected component of the similarity graph, identified and represented by its
    minimum `doc_id`. `n_links` counts the other rows a row is linked to, including exact
    duplicates. Texts are compared in full. A text that is null or has no words has no links and
    forms a singleton class.

    Every row is treated as a document, so repeated rows count as duplicates. If ids are not unique
    integers, `class_id` is a surrogate key that preserves their order. All input columns pass
    through, except that the output columns overwrite any with the same name.
    """
    rows = with_row_ids(documents)
    texts = rows.select("row_id", "text")
    compute_signatures = partial(_compute_signatures, config.width, config.banding)
    with temporary_store(rows.sparkSession) as store:
        signatures = store(texts.mapInArrow(compute_signatures, _SIGNATURE_SCHEMA))
        dedup_aggs = [F.min("row_id").alias("node"), F.count("*").alias("copies")]
        nodes = store(
            signatures.groupBy("digest", "n_grams", "buckets").agg(*dedup_aggs)
        )
        links = store(_find_links(texts, nodes, config, tile_grams, store))
        roots = component_roots(
            links.where("root < node").select("node", "root"), store
        )
        exact_links = nodes.where("copies > 1").select(
            "node", (F.col("copies") - 1).alias("links")
        )
        class_id = F.coalesce(F.min("root"), "node").alias("class_id")
        node_classes = store(
            union_by_name([links.drop("root"), exact_links, roots])
            .groupBy("node")
            .agg(class_id, F.sum("links").alias("n_links"))
        )
        text_classes = nodes.select("node", "digest").join(
            broadcast_if_small(node_classes), "node"
        )
        row_classes = stored(
            signatures.join(text_classes, "digest").select(
                "row_id", "class_id", "n_links"
            )
        )
    result = (
        rows.join(broadcast_if_small(row_classes), "row_id", "left")
        .withColumn("text", F.col("text").cast("string"))
        .withColumn("class_id", F.coalesce("class_id", "row_id"))
        .withColumn("n_links", F.coalesce("n_links", F.lit(0)))
        .withColumn("is_representative", F.col("class_id") == F.col("row_id"))
    )
    return unwrap_passthrough(
        result, "text", "class_id", "n_links", "is_representative"
    )


def _compute_signatures(
    width: int, banding: Banding, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for block in iter_blocks(batches, _SIGNATURE_BLOCK_BYTES):
        texts = Texts.of(block["text"])
        grams, counts = word_grams(texts, width)
        buckets = banding.band_hashes(grams, counts)
        has_words = counts > 0
        digests = pa.array([sha256(text).digest() for text in texts.to_list()])
        offsets = np.arange(0, buckets.size + 1, banding.bands, dtype=np.int32)
        yield pa.record_batch(
            {
                "row_id": block["row_id"].filter(has_words),
                "digest": digests.filter(has_words),
                "n_grams": counts[has_words],
                "buckets": pa.ListArray.from_arrays(
                    offsets, buckets.ravel().view(np.int64)
                ),
            }
        )


def _find_links(
    texts: DataFrame,
    nodes: DataFrame,
    config: SimilarityConfig,
    tile_grams: int,
    store: Materializer,
) -> DataFrame:
    """Return rows of a `node`, a partial count of its `links`, and a `root` reachable from it."""
    candidates = store(_find_shared_buckets(nodes, tile_grams, store))
    candidates = _resolve_hot_buckets(texts, candidates, config, tile_grams, store)
    members = _assign_tiles(candidates, tile_grams, store)
    clique_members = members.where("clique IS NOT NULL")
    tile_aggs = [F.sum("copies").alias("in_tile"), F.min("node").alias("least")]
    clique_tiles = store(clique_members.groupBy("clique", "tile").agg(*tile_aggs))
    tile_pairs = store(_candidate_tile_pairs(members, clique_tiles))
    tiles = store(_build_tiles(texts, members, config.width, "tile"))
    verified_links = _verify(tiles, tile_pairs, config.threshold, tile_grams)
    return union_by_name(
        [verified_links, _intra_clique_links(clique_members, clique_tiles)]
    )


def _find_shared_buckets(
    nodes: DataFrame, tile_grams: int, store: Materializer
) -> DataFrame:
    """Return nodes with `shared` buckets, plus each bucket's `size` and minimum node (`least`)."""
    weight = F.greatest(F.col("n_grams"), F.lit(tile_grams // _TILE_DOCUMENTS)).alias(
        "weight"
    )
    node_buckets = nodes.select(
        "node", "copies", weight, F.explode("buckets").alias("bucket")
    )
    size = F.sum("weight").alias("size")
    min_node = F.min("node").alias("least")
    buckets = node_buckets.groupBy("bucket").agg(
        size, min_node, F.count("*").alias("members")
    )
    shared_buckets = store(buckets.where("members > 1").drop("members"))
    return (
        node_buckets.join(broadcast_if_small(shared_buckets), "bucket")
        .groupBy("node", "copies", "weight")
        .agg(F.collect_list(F.struct("size", "least", "bucket")).alias("shared"))
        .withColumn("clique", F.lit(None).cast("long"))
    )


def _resolve_hot_buckets(
    texts: DataFrame,
    candidates: DataFrame,
    config: SimilarityConfig,
    tile_grams: int,
    store: Materializer,
) -> DataFrame:
    """Populate `clique` for clique members and remove outliers from hot buckets."""
    size_limit = HOT_BUCKET_TILES * tile_grams
    hot_nodes = candidates.where(F.array_max("shared.size") > size_limit)
    n_grams = hot_nodes.agg(F.sum("weight")).first()[0]
    if not n_grams:
        return candidates
    with temporary_store(texts.sparkSession) as temp_store:
        members = _assign_tiles(hot_nodes, tile_grams, temp_store)
        tiles = temp_store(_build_tiles(texts, members, config.width, "home", "part"))
        resolved_nodes = store(
            find_cliques_and_outliers(tiles, n_grams, config.threshold)
        )
    small_buckets = F.filter("shared", lambda bucket: bucket["size"] <= size_limit)
    return store(
        candidates.drop("clique")
        .join(broadcast_if_small(resolved_nodes), "node", "left")
        .withColumn(
            "shared",
            F.when(F.col("is_stray"), small_buckets).otherwise(F.col("shared")),
        )
        .where(F.size("shared") > 0)
        .drop("is_stray")
    )


def _assign_tiles(
    candidates: DataFrame, tile_grams: int, store: Materializer
) -> DataFrame:
    """Assign each node a `tile`, derived from a group key (`home`) and a salt (`part`).

    The group key is the node's clique if it has one, otherwise the minimum node in its largest
    bucket. Large groups are hash-partitioned into several tiles.
    """
    keyed_nodes = candidates.withColumn(
        "home", F.coalesce("clique", F.array_max("shared")["least"])
    )
    tile_counts = keyed_nodes.groupBy("home").agg(
        F.ceil(F.sum("weight") / tile_grams).alias("parts")
    )
    return (
        keyed_nodes.join(
            broadcast_if_small(store(tile_counts.where("parts > 1"))), "home", "left"
        )
        .withColumn("part", F.coalesce(F.pmod(F.xxhash64("node"), "parts"), F.lit(0)))
        .withColumn("tile", F.xxhash64("home", "part"))
    )


def _candidate_tile_pairs(members: DataFrame, clique_tiles: DataFrame) -> DataFrame:
    """Return the (`tile`, `other`) pairs to compare, treating a clique as one bucket member."""
    clique_or_tile = F.coalesce("clique", "tile").alias("tile")
    bucket_tiles = members.select(
        F.explode("shared.bucket").alias("bucket"), clique_or_tile
    ).distinct()
    tile_pairs = (
        bucket_tiles.join(bucket_tiles.withColumnRenamed("tile", "other"), "bucket")
        .where("tile < other")
        .select("tile", "other")
        .distinct()
    )
    clique_lookup = broadcast_if_small(clique_tiles.select("clique", "tile"))
    for side in ("tile", "other"):
        expanded = tile_pairs.join(clique_lookup.toDF(side, "of_clique"), side, "left")
        tile_pairs = expanded.withColumn(side, F.coalesce("of_clique", side)).drop(
            "of_clique"
        )
    return tile_pairs


def _intra_clique_links(members: DataFrame, clique_tiles: DataFrame) -> DataFrame:
    """Count one link from each clique member to every document in the clique's other tiles."""
    clique_totals = clique_tiles.groupBy("clique").agg(
        F.sum("in_tile").alias("in_clique"), F.min("least").alias("root")
    )
    links = (F.col("in_clique") - F.col("in_tile")).alias("links")
    tile_links = clique_tiles.join(clique_totals, "clique").select(
        "tile", links, "root"
    )
    return members.join(broadcast_if_small(tile_links), "tile").select(
        "node", "links", "root"
    )


def _build_tiles(
    texts: DataFrame, members: DataFrame, width: int, *key: str
) -> DataFrame:
    """Return one row per tile, with its `key` columns and the n-gram `sets` of its members."""
    members = broadcast_if_small(members.select("node", "copies", *key))
    schema = members.select(*key).schema.add("sets", from_arrow_type(TILE_TYPE))
    return (
        texts.withColumnRenamed("row_id", "node")
        .join(members, "node")
        .groupBy(*key)
        .agg(F.collect_list(F.struct("node", "copies", "text")).alias("members"))
        .mapInArrow(partial(_build_gram_sets, width), schema)
    )


def _verify(
    tiles: DataFrame, meetings: DataFrame, threshold: float, tile_grams: int
) -> DataFrame:
    """Compare n-gram sets within each tile and across the candidate tile pairs in `meetings`.

    For each comparison, return every linked `node`, its number of `links`, and the minimum node
    reachable from it (`root`).
    """
    estimated_grams = 2 * tile_grams * meetings.count()
    paired_tiles = (
        meetings.join(tiles, "tile")
        .join(tiles.toDF("other", "other_sets"), "other")
        .repartition(
            math.ceil(estimated_grams / _VERIFIED_GRAMS_PER_TASK) or 1, "tile", "other"
        )
    )
    return (
        union_by_name([tiles, paired_tiles])
        .select("sets", "other_sets")
        .mapInArrow(
            partial(_verify_tile_pairs, threshold),
            "node bigint, links bigint, root bigint",
        )
    )


def _build_gram_sets(
    width: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in filter(len, batches):
        tiles = []
        for members in batch["members"]:
            nodes, copies, texts = members.values.flatten()
            tile = Tile.of(nodes.to_numpy(), copies.to_numpy(), Texts.of(texts), width)
            tiles.append(tile.to_row())
        yield batch.drop_columns("members").append_column(
            "sets", pa.array(tiles, TILE_TYPE)
        )


def _verify_tile_pairs(
    threshold: float, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        results = [np.empty((3, 0), np.int64)]
        for sets, other_sets in zip(batch["sets"], batch["other_sets"]):
            left = Tile.from_row(sets.as_py())
            right = Tile.from_row(other_sets.as_py()) if other_sets.is_valid else left
            results += compare_tiles(left, right, threshold)
        yield pa.record_batch(
            list(np.concatenate(results, axis=1)), ["node", "links", "root"]
        )
