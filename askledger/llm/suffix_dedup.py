"""Remove all occurrences of long duplicate byte strings using a sparse suffix array.

Sorting every suffix would shuffle hundreds of times the corpus size. Instead, each *window* of
`min_length` bytes is assigned an *anchor* based only on its content (its minimizer), so identical
windows have the same anchor offset. Consecutive windows that share an anchor form a *segment*.

1. Bucket segments by the bytes at their anchor. Drop singletons, which cannot be duplicates.
2. Load the content of the remaining segments. In each shard of buckets, use `deep_shallow_sort` to
   sort the suffixes that start at the anchors and the reversed prefixes that end there.
3. Mark two anchors as a match when their common suffix and prefix total at least `min_length` bytes.
4. Salt buckets that are too large for one task and sort each sub-bucket separately. Split the
   distinct segments of each sub-bucket by the anchor's offset in the window, which makes more bytes
   available for the bucket key, and sort again. No match is lost, however common a passage is.

Hashes only select which suffixes are compared. Duplicates are confirmed on the actual bytes.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from askledger.llm.arrays import (
    concat_ranges,
    find_runs,
    mix_hash64,
    window_hashes,
    window_minima,
)
from askledger.llm.frames import with_row_ids, unwrap_passthrough, passthrough_schema
from askledger.llm.shards import per_shard, shard_count
from askledger.llm.staging import Materializer, stored, temporary_store
from askledger.llm.suffix_sort import deep_shallow_sort, to_padded_matrix
from askledger.llm.texts import SPANS_TYPE, Spans, Texts, iter_blocks

SEGMENTS_PER_SHARD = 25_000

# A segment covers the windows starting at `start` and at the next `windows - 1` bytes. Its anchor is
# `lead` bytes after `start`. `repeats` counts consecutive identical segments in periodic text.
_SEGMENT_SCHEMA = (
    "row_id bigint, start int, windows int, lead int, repeats int, bucket bigint"
)
_SORT_OUTPUT_SCHEMA = (
    "row_id bigint, start bigint, end bigint, lead bigint, content binary"
)
_HASH_BLOCK_BYTES = 1 << 16


def remove_repeated_bytes(
    documents: DataFrame, min_length: int = 400, bucket_size: int = 1000
) -> DataFrame:
    """Remove every substring of `min_length` bytes that also occurs at another position.

    All occurrences are removed, including the first, whether in one document or several. They may
    overlap but never cross document boundaries. `bucket_size` is the number of suffixes from one
    bucket that a task sorts; it does not affect the result.

    Returns every row with `text` replaced by `kept` (binary, as removal may split a character),
    plus `n_bytes`, `n_removed` and `spans` (the maximal removed byte ranges). Null text is treated
    as empty, and long text is never truncated. Each row is a separate document regardless of
    `doc_id`, so duplicate rows match each other and all lose their text. Other columns pass through
    unless an output column has the same name.
    """
    if min_length < 1 or bucket_size < 4:
        raise ValueError("min_length must be at least 1 and bucket_size at least 4")
    indexed_df = with_row_ids(documents)
    shape = _WindowShape(min_length)
    with temporary_store(indexed_df.sparkSession) as materialize:
        matches_df = reduce(
            DataFrame.union,
            _find_repeated_spans(indexed_df, shape, bucket_size, materialize),
        )
        spans_df = stored(
            matches_df.groupBy("row_id").agg(
                F.collect_list(F.struct("start", "end")).alias("spans")
            )
        )
    schema = passthrough_schema(
        indexed_df, f"kept binary, n_bytes long, n_removed long, spans {SPANS_TYPE}"
    )
    result_df = indexed_df.join(spans_df, "row_id", "left").mapInArrow(
        _remove_spans, schema
    )
    return unwrap_passthrough(result_df, "kept", "n_bytes", "n_removed", "spans")


@dataclass(frozen=True)
class _WindowShape:
    """Window length, length of the hashed core at its anchor, and number of anchor offsets."""

    window: int

    @property
    def core(self) -> int:
        return math.ceil(self.window / 2)

    @property
    def offsets(self) -> int:
        return self.window - self.core + 1


def _find_repeated_spans(
    indexed_df: DataFrame,
    shape: _WindowShape,
    bucket_size: int,
    materialize: Materializer,
) -> Iterator[DataFrame]:
    """Yield the duplicate spans found in each pass, until no bucket needs salting."""
    spark = indexed_df.sparkSession
    texts_df = indexed_df.select("row_id", "text")
    with temporary_store(spark) as materialize_temp:
        all_segments_df = materialize_temp(
            texts_df.mapInArrow(partial(_extract_segments, shape), _SEGMENT_SCHEMA)
        )
        candidates_df = materialize(_drop_singleton_buckets(all_segments_df))
    num_segments = candidates_df.count()
    segments_df = _with_content(candidates_df, texts_df, shape)
    width = shape.offsets
    while True:
        shards = shard_count(spark, num_segments, SEGMENTS_PER_SHARD)
        num_salts = F.ceil(F.col("members") / bucket_size)
        salt = F.pmod(F.xxhash64("row_id", "start", "members"), num_salts)
        sharded_df = segments_df.withColumns(
            {
                "shard": F.pmod(F.xxhash64("bucket", salt), F.lit(shards)).cast("int"),
                "in_parts": num_salts > 1,
            }
        )
        result_df = materialize(
            per_shard(
                sharded_df, shards, partial(_sort_shard, shape), _SORT_OUTPUT_SCHEMA
            )
        )
        yield result_df.where(F.col("content").isNull()).select(
            "row_id", "start", "end"
        )
        unresolved_df = result_df.where(F.col("content").isNotNull())
        if unresolved_df.isEmpty():
            return
        width = math.ceil(width / 6)
        segments_df = materialize(
            _drop_singleton_buckets(_split_segments(unresolved_df, shape, width))
        )
        num_segments = segments_df.count()


def _extract_segments(
    shape: _WindowShape, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        segment_batches = [
            _block_segments(shape, block)
            for block in iter_blocks([batch], _HASH_BLOCK_BYTES)
        ]
        yield pa.concat_batches(segment_batches)


def _block_segments(shape: _WindowShape, block: pa.RecordBatch) -> pa.RecordBatch:
    texts = Texts.of(block["text"])
    core_hashes = window_hashes(mix_hash64(np.arange(256))[texts.codes], shape.core)
    # Pack the position into the low bits so that the minimum also gives the argmin.
    minimizers = window_minima(
        core_hashes << 32 | np.arange(len(core_hashes), dtype=np.uint64), shape.offsets
    )
    window_starts = concat_ranges(
        texts.bounds[:-1], np.maximum(texts.lengths - shape.window + 1, 0)
    )
    window_anchors = minimizers.astype(np.uint32)[window_starts]
    first_windows, window_counts = find_runs(window_anchors)
    start = window_starts[first_windows]
    anchor = window_anchors[first_windows].astype(np.int64)
    doc_indices = np.searchsorted(texts.bounds, start, "right") - 1

    repeats = np.ones(len(start), np.int32)
    run_starts, run_lengths = find_runs(
        doc_indices, core_hashes[anchor], window_counts, anchor - start
    )
    for run_start, run_length in zip(
        run_starts[run_lengths > 1].tolist(), run_lengths[run_lengths > 1].tolist()
    ):
        period = window_counts[run_start]
        run_bytes = texts.data[
            start[run_start] : start[run_start] + run_length * period + shape.window - 1
        ]
        if run_bytes[period:] == run_bytes[:-period]:
            repeats[run_start], repeats[run_start + 1 : run_start + run_length] = (
                run_length,
                0,
            )
    return pa.record_batch(
        {
            "row_id": block["row_id"].to_numpy()[doc_indices],
            "start": (start - texts.bounds[doc_indices]).astype(np.int32),
            "windows": window_counts.astype(np.int32),
            "lead": (anchor - start).astype(np.int32),
            "repeats": repeats,
            "bucket": core_hashes[anchor].view(np.int64),
        }
    ).filter(repeats > 0)


def _drop_singleton_buckets(segments_df: DataFrame) -> DataFrame:
    """Drop buckets with a single occurrence and add each bucket's segment count as `members`."""
    buckets_df = (
        segments_df.groupBy("bucket")
        .agg(F.count("*").alias("members"), F.sum("repeats").alias("occurrences"))
        .where(F.col("occurrences") > 1)
    )
    return segments_df.join(buckets_df.drop("occurrences"), "bucket")


def _with_content(
    segments_df: DataFrame, texts_df: DataFrame, shape: _WindowShape
) -> DataFrame:
    segments_agg = F.collect_list(F.struct(*segments_df.columns)).alias("segments")
    joined_df = texts_df.join(segments_df.groupBy("row_id").agg(segments_agg), "row_id")
    schema = StructType([*segments_df.schema]).add("content", "binary")
    return joined_df.mapInArrow(partial(_read_contents, shape), schema)


def _read_contents(
    shape: _WindowShape, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for block in iter_blocks(batches):
        texts, segment_lists = Texts.of(block["text"]), block["segments"]
        segments = pa.RecordBatch.from_struct_array(segment_lists.flatten())
        starts = (
            np.repeat(texts.bounds[:-1], segment_lists.value_lengths())
            + segments["start"].to_numpy()
        )
        ends = starts + segments["windows"].to_numpy() + shape.window - 1
        contents = [
            texts.data[start:end] for start, end in zip(starts.tolist(), ends.tolist())
        ]
        yield segments.append_column("content", pa.array(contents, pa.binary()))


def _split_segments(
    segments_df: DataFrame, shape: _WindowShape, width: int
) -> DataFrame:
    """Split segments into cells of `width` anchor offsets, bucketed by their windows' overlap."""
    anchor_offset = F.col("lead").cast("int")
    cell_id = F.col("cell")
    min_offset = anchor_offset - (F.length("content") - shape.window)
    cell_ids = F.sequence(
        F.floor(min_offset / width).cast("int"),
        F.floor(anchor_offset / width).cast("int"),
    )
    low = cell_id * width
    high = F.least((cell_id + 1) * width, F.lit(shape.offsets)) - 1
    overlap = F.substring(
        "content", anchor_offset - low + 1, shape.window - (high - low)
    )
    new_offset = F.least(anchor_offset, high)
    length = shape.window + new_offset - F.greatest(min_offset, low)
    return segments_df.withColumn("cell", F.explode(cell_ids)).select(
        "row_id",
        (F.col("start") + anchor_offset - new_offset).alias("start"),
        new_offset.alias("lead"),
        F.lit(1).alias("repeats"),
        F.xxhash64(cell_id, overlap).alias("bucket"),
        F.substring("content", anchor_offset - new_offset + 1, length).alias("content"),
    )


def _sort_shard(
    shape: _WindowShape, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield a shard's duplicate spans, then the segments (with content) that need another pass."""
    shard = pa.concat_batches(list(batches))
    row_id, start, anchor_offset, repeats = (
        shard[name].to_numpy().astype(np.int64)
        for name in ("row_id", "start", "lead", "repeats")
    )
    contents = shard["content"].to_pylist()
    length = np.array([len(content) for content in contents])
    prefixes = [
        content[:offset][::-1]
        for content, offset in zip(contents, anchor_offset.tolist())
    ]
    suffixes = [
        content[offset:] for content, offset in zip(contents, anchor_offset.tolist())
    ]
    backward_len, forward_len = _match_lengths(prefixes, suffixes, shape)
    is_periodic = repeats > 1
    backward_len[is_periodic] = anchor_offset[is_periodic]
    forward_len[is_periodic] = (
        length + (repeats - 1) * (length - shape.window + 1) - anchor_offset
    )[is_periodic]

    is_match = forward_len > 0
    unique_row_ids, doc_indices = np.unique(row_id[is_match], return_inverse=True)
    spans = Spans.union(
        Spans(
            doc_indices,
            (start + anchor_offset - backward_len)[is_match],
            (start + anchor_offset + forward_len)[is_match],
        )
    )
    null_offsets, null_contents = (
        pa.nulls(len(spans.owner), dtype) for dtype in (pa.int64(), pa.binary())
    )
    column_names = ["row_id", "start", "end", "lead", "content"]
    yield pa.record_batch(
        [
            unique_row_ids[spans.owner],
            spans.start,
            spans.end,
            null_offsets,
            null_contents,
        ],
        column_names,
    )

    salted_indices = np.flatnonzero(
        shard["in_parts"].to_numpy(zero_copy_only=False)
    ).tolist()
    distinct_indices = {
        (prefixes[index], suffixes[index]): index for index in salted_indices
    }
    segments = pa.record_batch(
        [row_id, start, start + length, anchor_offset, shard["content"]], column_names
    )
    yield segments.take(pa.array(distinct_indices.values(), pa.int64()))


def _match_lengths(
    prefixes: list[bytes], suffixes: list[bytes], shape: _WindowShape
) -> tuple[np.ndarray, np.ndarray]:
    """Return each anchor's backward and forward match lengths, or zeros if it has no match.

    The suffix array's longest common prefix (LCP) intervals are traversed widest first. Within an
    interval, an anchor's longest backward match is with a neighbour in sorted prefix order.
    """
    prefix_buffer = _StringBuffer(prefixes, shape.offsets)
    suffix_buffer = _StringBuffer(suffixes, shape.window)
    prefix_rank = np.argsort(deep_shallow_sort(prefixes))
    suffix_array = deep_shallow_sort(suffixes)
    lcp = np.append(0, suffix_buffer.shared(suffix_array[:-1], suffix_array[1:]))
    matches_prev = lcp >= shape.core
    backward_len, forward_len = np.zeros((2, len(suffix_array)), np.int64)
    while matches_prev.any():
        in_interval = matches_prev | np.append(matches_prev[1:], False)
        suffix_array = suffix_array[in_interval]
        lcp = lcp[in_interval]
        matches_prev = matches_prev[in_interval]
        interval_ids = np.cumsum(~matches_prev) - 1
        inner_lcp = np.where(matches_prev, lcp, shape.window)
        interval_lcp = np.minimum.reduceat(inner_lcp, np.flatnonzero(~matches_prev))[
            interval_ids
        ]
        prefix_order = suffix_array[
            np.argsort(interval_ids * len(prefix_rank) + prefix_rank[suffix_array])
        ]
        first = prefix_order[:-1][matches_prev[1:]]
        second = prefix_order[matches_prev]
        backward_lcp = prefix_buffer.shared(first, second)
        is_match = backward_lcp + interval_lcp[matches_prev] >= shape.window
        for anchors in (first[is_match], second[is_match]):
            backward_len[anchors] = np.maximum(
                backward_len[anchors], backward_lcp[is_match]
            )
            forward_len[anchors] = interval_lcp[matches_prev][is_match]
        matches_prev &= lcp > interval_lcp
    return backward_len, forward_len


class _StringBuffer:
    """Strings of at most `width` bytes, stored as a padded matrix for vectorized comparison."""

    def __init__(self, strings: list[bytes], width: int) -> None:
        self._rows = to_padded_matrix(strings, width + 1)
        self._lengths = np.array([len(string) for string in strings])

    def shared(self, first: np.ndarray, second: np.ndarray) -> np.ndarray:
        """Return the longest common prefix length for each pair of string indices."""
        is_mismatch = self._rows[first] != self._rows[second]
        is_mismatch[:, -1] = True
        min_lengths = np.minimum(self._lengths[first], self._lengths[second])
        return np.minimum(is_mismatch.argmax(axis=1), min_lengths)


def _remove_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for block in iter_blocks(batches):
        texts = Texts.of(block["text"])
        spans = Spans.union(Spans.of(block["spans"]))
        yield pa.record_batch(
            {
                "carried": block["carried"],
                "kept": texts.without(spans).to_arrow(),
                "n_bytes": texts.lengths,
                "n_removed": spans.covered(len(texts)),
                "spans": spans.to_arrow(len(texts)),
            }
        )
