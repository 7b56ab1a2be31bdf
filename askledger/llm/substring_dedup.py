"""Deduplicate passages across documents using a de Bruijn graph.

Nodes are sequences of `k - 1` words, each sequence of `k` words is an edge between two nodes, and a
document is a walk through the graph. A *step* is an edge that also occurs in an earlier document,
its *source*.

1. Shard the edges by fingerprint and resolve each repeated edge's source document and position.
2. Join each node's incoming and outgoing steps to find the nodes where a walk and its source
   converge or diverge. Compact the steps between two such nodes into one non-branching path.
3. Verify each path by comparing its words with those at the corresponding source position.

A fingerprint collision therefore never causes a word to be removed. At worst it masks one window's
true source, with a probability of 1 in 2^64 for each other window in the corpus.
"""

from collections.abc import Iterator
from functools import partial
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from askledger.llm.arrays import find_runs
from askledger.llm.frames import (
    with_row_ids,
    total_bytes,
    unwrap_passthrough,
    passthrough_schema,
)
from askledger.llm.shards import (
    SHUFFLE_BLOCK_SCHEMA,
    group_payloads_by_kind,
    partition_records,
    shuffle_and_map,
    records,
    shard_count,
    deserialize_records,
)
from askledger.llm.staging import Materializer, stored, temporary_store
from askledger.llm.texts import SPANS_TYPE, Spans, Texts, Words, iter_blocks

TEXT_BYTES_PER_SHARD = 8 << 20

_EDGE_DTYPE = np.dtype([("fingerprint", "u8"), ("row_id", "i8"), ("position", "i4")])
_STEP_DTYPE = np.dtype(
    [("row_id", "i8"), ("position", "i4"), ("source_id", "i8"), ("shift", "i4")]
)
_STEP_SCHEMA = "row_id bigint, position int, source_id bigint, shift int"
_EDGE_BLOCK_BYTES = 2 << 20
_SETTLED, _UNSETTLED = range(2)

# Paths are verified in chunks aligned to multiples of this many edges in the source. This limits a
# source to 64 chunk digests per word, regardless of how many documents copy from it.
_STRETCH_EDGES = 128


def remove_repeated_passages(documents: DataFrame, window: int = 13) -> DataFrame:
    """Remove every sequence of `window` words that also occurs in a document with a smaller id.

    Words are split on ASCII whitespace and compared without normalization. The first document
    containing a passage keeps all its occurrences. Windows are matched against the original input.

    Returns every row with the remaining `text` in its original formatting, plus `n_words`,
    `n_removed` and `spans` (the removed word ranges). Null text stays null and has zero words, and
    long text is never truncated. Each row is a separate document: rows with a null id sort last,
    and one of each set of duplicate rows keeps its text. Other columns pass through unless an
    output column has the same name.
    """
    if window < 1:
        raise ValueError("window must be at least 1")
    indexed_df = with_row_ids(documents)
    texts_df = indexed_df.select("row_id", "text")
    with temporary_store(indexed_df.sparkSession) as materialize:
        with temporary_store(indexed_df.sparkSession) as materialize_temp:
            paths_df = materialize(
                compact_paths(materialize_temp(find_repeated_steps(texts_df, window)))
            )
        spans_df = stored(
            verify_spans(paths_df, texts_df, window, materialize)
            .groupBy("row_id")
            .agg(F.collect_list(F.struct("start", "end")).alias("spans"))
        )
    schema = passthrough_schema(
        indexed_df, f"text binary, n_words long, n_removed long, spans {SPANS_TYPE}"
    )
    result_df = indexed_df.join(spans_df, "row_id", "left").mapInArrow(
        _remove_spans, schema
    )
    result_df = result_df.withColumn("text", F.col("text").cast("string"))
    return unwrap_passthrough(result_df, "text", "n_words", "n_removed", "spans")


def find_repeated_steps(texts_df: DataFrame, window: int) -> DataFrame:
    """Return each edge at `position` that also occurs in `source_id` at `position + shift`.

    Each block of documents is deduplicated map-side and emits only the earliest document's edges.
    This avoids shard skew even when a passage appears in a third of the corpus.
    """
    shards = shard_count(
        texts_df.sparkSession, total_bytes(texts_df), TEXT_BYTES_PER_SHARD
    )
    # Sort for determinism: a retried task must form the same blocks and emit the same payloads.
    sorted_df = texts_df.sortWithinPartitions("row_id")
    blocks_df = sorted_df.mapInArrow(
        partial(_emit_edges, window, shards), SHUFFLE_BLOCK_SCHEMA
    )
    return shuffle_and_map(blocks_df, shards, _resolve_edge_sources, _STEP_SCHEMA)


def compact_paths(steps_df: DataFrame) -> DataFrame:
    """Merge consecutive steps that follow one source into maximal paths from node `start` to `end`."""
    path_keys = ["row_id", "source_id", "shift"]
    outgoing_df = steps_df.select(
        *path_keys, F.col("position").alias("node"), F.lit(True).alias("leaves")
    )
    incoming_df = steps_df.select(
        *path_keys, (F.col("position") + 1).alias("node"), F.lit(True).alias("ends")
    )
    endpoints_df = outgoing_df.join(incoming_df, [*path_keys, "node"], "full").where(
        F.col("leaves").isNull() | F.col("ends").isNull()
    )
    next_endpoint = F.lead("node").over(Window.partitionBy(*path_keys).orderBy("node"))
    return (
        endpoints_df.withColumn("end", next_endpoint)
        .where("leaves")
        .select(*path_keys, F.col("node").alias("start"), "end")
    )


def verify_spans(
    paths_df: DataFrame, texts_df: DataFrame, window: int, materialize: Materializer
) -> DataFrame:
    """Return the word ranges (`start`, `end`) of path chunks whose digest matches their source's."""
    shift, chunk_id = F.col("shift"), F.col("stretch")
    first_edge = F.col("start") + shift
    last_edge = F.col("end") + shift - 1
    chunk_ids = F.sequence(
        F.floor(first_edge / _STRETCH_EDGES), F.floor(last_edge / _STRETCH_EDGES)
    )
    start = F.greatest(first_edge, chunk_id * _STRETCH_EDGES)
    end = F.least(last_edge, (chunk_id + 1) * _STRETCH_EDGES - 1) + window
    chunks_df = paths_df.withColumn("stretch", F.explode(chunk_ids)).select(
        F.struct(
            "row_id", (start - shift).alias("start"), (end - shift).alias("end")
        ).alias("own"),
        F.struct(
            F.col("source_id").alias("row_id"), start.alias("start"), end.alias("end")
        ).alias("source"),
    )
    spans_df = (
        chunks_df.select(F.inline(F.array("own", "source")))
        .groupBy("row_id")
        .agg(F.collect_set(F.struct("start", "end")).alias("spans"))
    )
    digests_df = materialize(
        texts_df.join(spans_df, "row_id").mapInArrow(
            _compute_span_digests,
            "row_id bigint, start bigint, end bigint, digest binary",
        )
    )
    span_keys = ["row_id", "start", "end"]
    source_digests_df = chunks_df.select("source.*", "own").join(digests_df, span_keys)
    return (
        source_digests_df.select("own.*", "digest")
        .join(digests_df, [*span_keys, "digest"])
        .select(*span_keys)
    )


def _find_sources(edges: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices and step records of edges that also occur under a smaller `row_id`."""
    fingerprints = np.ascontiguousarray(edges["fingerprint"])
    order = np.argsort(fingerprints)
    _, group_sizes = find_runs(fingerprints[order])
    duplicate_indices = order[np.repeat(group_sizes > 1, group_sizes)]
    duplicates = edges.take(duplicate_indices)
    order = np.lexsort(
        (duplicates["position"], duplicates["row_id"], duplicates["fingerprint"])
    )
    duplicate_indices = duplicate_indices[order]
    duplicates = duplicates.take(order)
    # Edges recur in periodic text. Pair the n-th occurrences to keep the path contiguous.
    group_starts, group_sizes = find_runs(duplicates["fingerprint"])
    doc_run_starts, doc_run_lengths = find_runs(
        duplicates["fingerprint"], duplicates["row_id"]
    )
    occurrence_indices = np.arange(len(duplicates)) - np.repeat(
        doc_run_starts, doc_run_lengths
    )
    source_counts = np.repeat(
        doc_run_lengths[np.searchsorted(doc_run_starts, group_starts)], group_sizes
    )
    source_edges = duplicates.take(
        np.repeat(group_starts, group_sizes) + occurrence_indices % source_counts
    )
    steps = records(
        _STEP_DTYPE,
        row_id=duplicates["row_id"],
        position=duplicates["position"],
        source_id=source_edges["row_id"],
        shift=source_edges["position"] - duplicates["position"],
    )
    is_after_source = duplicates["row_id"] > source_edges["row_id"]
    return duplicate_indices[is_after_source], steps.compress(is_after_source)


def _emit_edges(
    window: int, shards: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for block in iter_blocks(batches, _EDGE_BLOCK_BYTES):
        words = Words(Texts.of(block["text"]))
        doc_indices, position, fingerprint = words.windows(words.hashes(), window)
        row_id = block["row_id"].to_numpy()[doc_indices]
        edges = records(
            _EDGE_DTYPE, fingerprint=fingerprint, row_id=row_id, position=position
        )
        duplicate_indices, steps = _find_sources(edges)
        is_unresolved = np.ones(len(edges), bool)
        is_unresolved[duplicate_indices] = False
        yield partition_records(steps, shards, _SETTLED)
        yield partition_records(edges.compress(is_unresolved), shards, _UNSETTLED)


def _resolve_edge_sources(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    payloads_by_kind = group_payloads_by_kind(batches)
    _, new_steps = _find_sources(
        deserialize_records(payloads_by_kind.pop(_UNSETTLED, []), _EDGE_DTYPE)
    )
    steps = np.concatenate(
        [deserialize_records(payloads_by_kind[_SETTLED], _STEP_DTYPE), new_steps]
    )
    steps = steps.take(np.argsort(steps["row_id"]))
    yield pa.record_batch({name: steps[name] for name in _STEP_DTYPE.names})


def _compute_span_digests(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for block in iter_blocks(batches):
        spans = Spans.of(block["spans"])
        phrases = Words(Texts.of(block["text"])).phrases(spans)
        yield pa.record_batch(
            {
                "row_id": block["row_id"].to_numpy()[spans.owner],
                "start": spans.start,
                "end": spans.end,
                "digest": pa.array(
                    [sha256(phrase).digest() for phrase in phrases], pa.binary()
                ),
            }
        )


def _remove_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for block in iter_blocks(batches):
        texts = Texts.of(block["text"])
        spans = Spans.union(Spans.of(block["spans"]))
        words = Words(texts)
        yield pa.record_batch(
            {
                "carried": block["carried"],
                "text": texts.without(words.byte_spans(spans)).to_arrow(
                    nulls_of=block["text"]
                ),
                "n_words": words.counts,
                "n_removed": spans.covered(len(texts)),
                "spans": spans.to_arrow(len(texts)),
            }
        )
