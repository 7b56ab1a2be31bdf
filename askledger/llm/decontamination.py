"""Detect and remove benchmark contamination in training documents.

The benchmark's normalised n-grams are broadcast as a hash set. Every window of every document is
looked up in it, and hash matches are verified by comparing the words. Documents are not shuffled.
"""

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from askledger.llm.arrays import (
    lengths_to_offsets,
    parent_indices,
    concat_ranges,
    window_hashes,
)
from askledger.llm.frames import (
    wrap_passthrough,
    column,
    text_bytes,
    unwrap_passthrough,
    passthrough_schema,
)
from askledger.llm.shards import broadcast
from askledger.llm.staging import stored, temporary_store
from askledger.llm.texts import SPANS_TYPE, Spans, Texts, Words, iter_blocks

BROADCAST_BYTES = 64 << 20

# Every non-alphanumeric ASCII character is a word separator.
SEPARATORS = bytes(code for code in range(128) if not chr(code).isalnum())

_CONTAMINATION_SCHEMA = f"text binary, n_words bigint, n_hit bigint, spans {SPANS_TYPE}, items array<string>"
_BYTES_PER_ENTRY = 48


def find_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    window: int = 10,
    broadcast_bytes: int = BROADCAST_BYTES,
) -> DataFrame:
    """Annotate each document with the word spans that match a window of a benchmark item.

    ASCII letters are lower-cased, and words are runs of ASCII letters, digits and any non-ASCII
    characters. A window is `window` consecutive words of an item's `text`, or the whole item if it
    is shorter. If the benchmark's windows exceed `broadcast_bytes`, they are hash-partitioned into
    partitions of about that size, and the documents are scanned once per partition.

    Adds `n_words`, `n_hit`, `spans` (the runs of matched words), `items` (the distinct matching
    `item_id`s, as sorted strings) and `contaminated`, overwriting columns with those names. Null
    and empty texts have no words, and long texts are never truncated. An item with a null id still
    matches but is omitted from `items`. Rows are processed independently, regardless of their ids.
    """
    matches_df = _match_benchmark(
        documents, benchmark, window, broadcast_bytes
    ).withColumns(
        {"text": F.col("text").cast("string"), "contaminated": F.col("n_hit") > 0}
    )
    return unwrap_passthrough(
        matches_df, "text", "n_words", "n_hit", "spans", "items", "contaminated"
    )


def decontaminate(
    documents: DataFrame,
    benchmark: DataFrame,
    remove: str = "documents",
    window: int = 10,
    broadcast_bytes: int = BROADCAST_BYTES,
) -> DataFrame:
    """Remove the whole `"documents"`, or only the `"spans"`, that `find_contamination` flags.

    Clean rows, including those with null text, are unchanged, as are all columns except `text`.
    """
    if remove not in ("documents", "spans"):
        raise ValueError('remove must be "documents" or "spans"')
    matches_df = _match_benchmark(documents, benchmark, window, broadcast_bytes)
    if remove == "documents":
        clean_df = matches_df.where(F.col("n_hit") == 0)
    else:
        clean_df = matches_df.mapInArrow(
            _remove_spans, passthrough_schema(matches_df, "text binary")
        )
    clean_df = unwrap_passthrough(
        clean_df.withColumn("text", F.col("text").cast("string")), "text"
    )
    return clean_df.select(*map(column, documents.columns))


def _match_benchmark(
    documents: DataFrame, benchmark: DataFrame, window: int, broadcast_bytes: int
) -> DataFrame:
    if window < 1:
        raise ValueError("window must be at least 1")
    spark = documents.sparkSession
    empty_matches = {
        "spans": F.array().cast(SPANS_TYPE),
        "items": F.array().cast("array<string>"),
    }
    df = wrap_passthrough(documents, "text", text=text_bytes(), **empty_matches)
    items_df = benchmark.select(
        F.col("item_id").cast("string"), text_bytes().alias("text")
    )
    with temporary_store(spark) as materialize:
        schema = "item_id string, phrase binary"
        windows_df = materialize(
            items_df.mapInArrow(
                partial(_hash_benchmark_windows, window), schema
            ).distinct()
        )
        entry_bytes = (
            F.octet_length(F.concat_ws("", "item_id", "phrase")) + _BYTES_PER_ENTRY
        )
        num_partitions = math.ceil(
            (windows_df.agg(F.sum(entry_bytes)).first()[0] or 1) / broadcast_bytes
        )
        for partition_id in range(num_partitions):
            partition_df = windows_df.where(
                F.pmod(F.xxhash64("phrase", "item_id"), F.lit(num_partitions))
                == partition_id
            )
            index = broadcast(spark, _WindowIndex(partition_df.toArrow()))
            # Materialize between scans so that a task holds one benchmark partition at a time.
            df = stored(df) if partition_id else df
            df = df.mapInArrow(
                partial(_scan, index), passthrough_schema(df, _CONTAMINATION_SCHEMA)
            )
    return df


def _words(texts: pa.Array) -> Words:
    return Words(Texts.of(texts).lower_ascii(), SEPARATORS)


def _hash_benchmark_windows(
    window: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for block in iter_blocks(batches):
        words = _words(block["text"])
        widths = np.minimum(words.counts, window)
        window_counts = np.where(widths > 0, words.counts - widths + 1, 0)
        item_idx = parent_indices(window_counts)
        starts = concat_ranges(0, window_counts)
        phrases = words.phrases(Spans(item_idx, starts, starts + widths[item_idx]))
        yield pa.record_batch(
            {
                "item_id": block["item_id"].take(item_idx),
                "phrase": pa.array(phrases, pa.binary()),
            }
        )


class _WindowIndex:
    """An array-backed hash set of windows. Bucket `b` holds entries `bounds[b]:bounds[b + 1]`."""

    def __init__(self, windows: pa.Table) -> None:
        hashes = [np.empty(0, np.uint64)]
        self._widths = set()
        for block in iter_blocks(windows.to_batches(), column="phrase"):
            words = _words(block["phrase"])
            word_hashes = words.hashes()
            phrase_hashes = np.empty(len(block), np.uint64)
            for width in np.unique(words.counts).tolist():
                width_mask = words.counts == width
                phrase_hashes[width_mask] = window_hashes(word_hashes, width)[
                    words.bounds[:-1][width_mask]
                ]
                self._widths.add(width)
            hashes.append(phrase_hashes)
        hashes = np.concatenate(hashes)
        sort_idx = np.argsort(hashes)
        self._hashes = hashes[sort_idx]
        self._windows = windows.take(sort_idx).combine_chunks()
        self._bits = max(16, (4 * len(hashes)).bit_length())
        bucket_sizes = np.bincount(self._slots(hashes), minlength=1 << self._bits)
        self._bounds = lengths_to_offsets(bucket_sizes).astype(np.int32)

    def _slots(self, hashes: np.ndarray) -> np.ndarray:
        return (hashes >> 64 - self._bits).view(np.int64)

    def verified_hits(self, words: Words) -> tuple[Spans, list[str | None]]:
        """Return the span and item id of every window match, excluding hash collisions."""
        word_hashes = words.hashes()
        candidates = [np.empty((3, 0), np.int64)]
        for width in self._widths:
            hashes = window_hashes(word_hashes, width)
            buckets = self._slots(hashes)
            bucket_sizes = self._bounds[1:][buckets] - self._bounds[buckets]
            starts = np.flatnonzero(bucket_sizes)
            entry_idx = concat_ranges(
                self._bounds[buckets[starts]], bucket_sizes[starts]
            )
            starts = np.repeat(starts, bucket_sizes[starts])
            hash_matches = self._hashes[entry_idx] == hashes[starts]
            candidates.append(
                np.stack(
                    [
                        starts[hash_matches],
                        starts[hash_matches] + width,
                        entry_idx[hash_matches],
                    ]
                )
            )
        starts, ends, entry_idx = np.concatenate(candidates, axis=1)
        doc_idx = np.searchsorted(words.bounds, starts, "right") - 1
        hits = Spans(
            doc_idx, starts - words.bounds[doc_idx], ends - words.bounds[doc_idx]
        )
        windows = self._windows.take(entry_idx)
        phrase_matches = [
            a == b for a, b in zip(words.phrases(hits), windows["phrase"].to_pylist())
        ]
        is_verified = np.array(phrase_matches, bool) & (
            hits.end <= words.counts[doc_idx]
        )
        item_ids = windows["item_id"].filter(is_verified).to_pylist()
        return (
            Spans(doc_idx[is_verified], hits.start[is_verified], hits.end[is_verified]),
            item_ids,
        )


def _scan(
    index: Broadcast, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Merge the matches for one benchmark partition into the accumulated `spans` and `items`."""
    for block in iter_blocks(batches):
        words = _words(block["text"])
        hits, hit_item_ids = index.value.verified_hits(words)
        items_by_doc = [
            set(previous_ids) for previous_ids in block["items"].to_pylist()
        ]
        for doc_idx, item_id in zip(hits.owner.tolist(), hit_item_ids):
            items_by_doc[doc_idx].add(item_id)
        spans = Spans.union(Spans.of(block["spans"]), hits)
        yield pa.record_batch(
            {
                "carried": block["carried"],
                "text": block["text"],
                "n_words": words.counts,
                "n_hit": spans.covered(len(block)),
                "spans": spans.to_arrow(len(block)),
                "items": pa.array(
                    [sorted(ids - {None}) for ids in items_by_doc],
                    pa.list_(pa.string()),
                ),
            }
        )


def _remove_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for block in iter_blocks(batches):
        spans = _words(block["text"]).byte_spans(Spans.of(block["spans"]))
        clean_texts = (
            Texts.of(block["text"]).without(spans).to_arrow(nulls_of=block["text"])
        )
        yield pa.record_batch({"carried": block["carried"], "text": clean_texts})
