"""Contiguous text buffers, with vectorized word splitting and span removal."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from askledger.llm.arrays import (
    lengths_to_offsets,
    merge_spans,
    parent_indices,
    concat_ranges,
    find_runs,
    mix_hash64,
    window_hashes,
)

BLOCK_BYTES = 1 << 20
WHITE_SPACE = b" \t\n\x0b\x0c\r"
SPANS_TYPE = "array<struct<start: bigint, end: bigint>>"

_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


def iter_blocks(
    batches: Iterable[pa.RecordBatch],
    block_bytes: int = BLOCK_BYTES,
    column: str = "text",
) -> Iterator[pa.RecordBatch]:
    """Slice batches into blocks of about `block_bytes` bytes of text, without splitting a row."""
    for batch in batches:
        lengths = pc.binary_length(batch[column]).fill_null(0).to_numpy()
        for start, num_rows in zip(
            *find_runs(lengths_to_offsets(lengths)[:-1] // block_bytes)
        ):
            yield batch.slice(start, num_rows)
        # Arrow's memory pool retains freed memory; release it so that NumPy can use it.
        pa.default_memory_pool().release_unused()


@dataclass(frozen=True)
class Spans:
    """Half-open spans, each relative to the start of the text at index `owner`."""

    owner: np.ndarray
    start: np.ndarray
    end: np.ndarray

    @classmethod
    def of(cls, column: pa.Array) -> Spans:
        """Build spans from a `SPANS_TYPE` column, treating nulls as empty lists."""
        spans = column.flatten()
        start, end = (
            spans.field(name).to_numpy().astype(np.int64) for name in ("start", "end")
        )
        return cls(
            parent_indices(column.value_lengths().fill_null(0).to_numpy()), start, end
        )

    @classmethod
    def union(cls, *span_sets: Spans) -> Spans:
        """Merge the inputs into sorted, maximal spans."""
        start, end = merge_spans(
            np.concatenate([spans.owner << 32 | spans.start for spans in span_sets]),
            np.concatenate([spans.owner << 32 | spans.end for spans in span_sets]),
        )
        return cls(start >> 32, start & 0xFFFFFFFF, end & 0xFFFFFFFF)

    def covered(self, num_texts: int) -> np.ndarray:
        """Return the total span length for each text."""
        return np.bincount(self.owner, self.end - self.start, num_texts).astype(
            np.int64
        )

    def to_arrow(self, num_texts: int) -> pa.Array:
        offsets = lengths_to_offsets(np.bincount(self.owner, minlength=num_texts))
        spans = pa.StructArray.from_arrays([self.start, self.end], ["start", "end"])
        return pa.ListArray.from_arrays(offsets.astype(np.int32), spans)


@dataclass(frozen=True)
class Texts:
    """Concatenated UTF-8 texts, where text `i` is `data[bounds[i]:bounds[i + 1]]`."""

    data: bytes
    bounds: np.ndarray

    @classmethod
    def of(cls, column: pa.Array) -> Texts:
        """Build texts from a string or binary column, treating nulls as empty."""
        column = column.cast(pa.large_binary()).fill_null(b"")
        _, offset_buffer, data = column.buffers()
        bounds = np.frombuffer(
            offset_buffer, np.int64, len(column) + 1, 8 * column.offset
        )
        return cls(
            data[bounds[0] : bounds[-1]].to_pybytes() if data else b"",
            bounds - bounds[0],
        )

    def __len__(self) -> int:
        return len(self.bounds) - 1

    @property
    def codes(self) -> np.ndarray:
        return np.frombuffer(self.data, np.uint8)

    @property
    def lengths(self) -> np.ndarray:
        return np.diff(self.bounds)

    def lower_ascii(self) -> Texts:
        """Lowercase ASCII letters, preserving byte offsets."""
        return Texts(self.data.lower(), self.bounds)

    def without(self, spans: Spans) -> Texts:
        """Return a copy with the given byte spans removed. Spans must be sorted and disjoint."""
        base = self.bounds[spans.owner]
        segments = zip(
            [0, *(base + spans.end).tolist()], [*(base + spans.start).tolist(), None]
        )
        data = b"".join([self.data[start:end] for start, end in segments])
        return Texts(data, lengths_to_offsets(self.lengths - spans.covered(len(self))))

    def to_list(self) -> list[bytes]:
        return [self.data[start:end] for start, end in pairwise(self.bounds.tolist())]

    def decoded(self) -> list[str]:
        """Decode each text, substituting the replacement character for invalid UTF-8."""
        return [text.decode(errors="replace") for text in self.to_list()]

    def to_arrow(self, nulls_of: pa.Array | None = None) -> pa.Array:
        """Convert to an Arrow binary array, applying the null mask of `nulls_of` if given."""
        buffers = [
            None,
            pa.py_buffer(self.bounds.astype(np.int32)),
            pa.py_buffer(self.data),
        ]
        column = pa.Array.from_buffers(pa.binary(), len(self), buffers)
        if nulls_of is None or not nulls_of.null_count:
            return column
        return pc.if_else(nulls_of.is_valid(), column, None)


class Words:
    """Words, defined as maximal runs of non-separator bytes, indexed across all texts.

    Word `w` is `texts.data[starts[w]:ends[w]]`, and text `i` has words `bounds[i]:bounds[i + 1]`.
    """

    def __init__(self, texts: Texts, separators: bytes = WHITE_SPACE) -> None:
        byte_classes = bytearray([1]) * 256
        for separator in separators:
            byte_classes[separator] = 0
        self.texts = texts
        self._inside = np.frombuffer(texts.data.translate(byte_classes), bool)
        is_continuation = np.zeros(len(self._inside) + 1, bool)
        is_continuation[1:-1] = self._inside[1:] & self._inside[:-1]
        is_continuation[texts.bounds] = False
        self.starts = np.flatnonzero(self._inside > is_continuation[:-1])
        self.ends = np.flatnonzero(self._inside > is_continuation[1:]) + 1
        self.bounds = np.searchsorted(self.starts, texts.bounds)
        self.counts = np.diff(self.bounds)

    def hashes(self) -> np.ndarray:
        """Compute a 64-bit hash of each full word, reading eight bytes at a time."""
        padded = self.texts.data + bytes(8)
        chunks = np.ndarray(len(padded) - 7, "<u8", padded, strides=(1,))
        lengths = self.ends - self.starts
        hashes = mix_hash64(
            chunks[self.starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)]
        )
        long_words = np.flatnonzero(lengths > 8)
        if len(long_words):
            tail_counts = (lengths[long_words] - 1) // 8
            word_idx = np.repeat(long_words, tail_counts)
            offset = 8 * concat_ranges(1, tail_counts)
            mask = _LOW_BYTE_MASKS[np.minimum(lengths[word_idx] - offset, 8)]
            tails = mix_hash64(
                (chunks[self.starts[word_idx] + offset] & mask) + mix_hash64(offset)
            )
            hashes[long_words] += np.add.reduceat(
                tails, lengths_to_offsets(tail_counts)[:-1]
            )
        return hashes + lengths.view(np.uint64)

    def windows(
        self, hashes: np.ndarray, width: int
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the text index, word position and hash of each sliding window of `width` words."""
        counts = np.maximum(self.counts - width + 1, 0)
        text_idx = parent_indices(counts)
        position = concat_ranges(0, counts)
        return (
            text_idx,
            position,
            window_hashes(hashes, width)[self.bounds[text_idx] + position],
        )

    def as_texts(self) -> Texts:
        """Return a `Texts` with one entry per word."""
        return Texts(
            self.texts.codes[self._inside].tobytes(),
            lengths_to_offsets(self.ends - self.starts),
        )

    def phrases(self, spans: Spans) -> Iterator[bytes]:
        """Yield the words of each non-empty span, joined by single spaces."""
        if not len(spans.owner):
            return
        offsets = lengths_to_offsets(self.ends - self.starts + 1)
        is_word_byte = np.ones(offsets[-1], bool)
        is_word_byte[offsets[1:] - 1] = False
        joined = np.full(offsets[-1], ord(" "), np.uint8)
        joined[is_word_byte] = self.texts.codes[self._inside]
        data = joined.tobytes()
        base = self.bounds[spans.owner]
        starts = offsets[base + spans.start]
        ends = offsets[base + spans.end] - 1
        for start, end in zip(starts.tolist(), ends.tolist()):
            yield data[start:end]

    def byte_spans(self, spans: Spans) -> Spans:
        """Convert word spans to byte spans, including trailing separators."""
        word_base = self.bounds[spans.owner]
        byte_base = self.texts.bounds[spans.owner]
        next_word_start = np.append(self.starts, len(self.texts.data))[
            word_base + spans.end
        ]
        end = np.minimum(next_word_start, self.texts.bounds[spans.owner + 1])
        return Spans(
            spans.owner,
            self.starts[word_base + spans.start] - byte_base,
            end - byte_base,
        )
