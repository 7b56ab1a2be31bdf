"""Partition n-grams into shards by their pivot, the second-to-last word.

An n-gram shares its pivot with all n-grams that have the same context, and with its own suffixes of
two or more words. One shuffle therefore co-locates nearly everything its probability depends on.

To handle skew, a pivot too frequent for one shard is split. Its bigrams are salted with the next
word and its longer n-grams with the previous word, so only n-grams sharing that word pair stay
co-located.

N-grams take several times the space of their source text. They are compressed and shuffled in
multiple passes, each of which rescans the text for one range of shards.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pandas as pd
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from askledger.llm.arrays import find_runs
from askledger.llm.texts import Texts, iter_blocks
from askledger.llm.vocabulary import gram_keys, gram_words

TEXT_BYTES_PER_PASS = 32 << 20
PACKED_GRAMS_SCHEMA = "shard int, grams binary"

# Placeholder for the leading words when an n-gram represents only its final bigram.
BLANK = 0

_SAMPLED_BYTES = 16 << 20
_GRAMS_PER_ROW = 1 << 15
_GRAMS_PER_BATCH = 1 << 20


@dataclass(frozen=True)
class Grams:
    """Columnar n-grams: one `words` array per position, with counts or row ids in `numbers`."""

    words: Sequence[np.ndarray]
    numbers: np.ndarray

    @classmethod
    def of(cls, batch: pa.RecordBatch, order: int) -> Grams:
        """Deserialize a batch of `PACKED_GRAMS_SCHEMA` rows."""
        return cls.joined(
            [cls.unpacked(packed, order) for packed in batch["grams"].to_pylist()]
        )

    @classmethod
    def unpacked(cls, packed: bytes, order: int) -> Grams:
        dictionary = np.frombuffer(
            packed, "<i8", int.from_bytes(packed[:8], "little"), offset=8
        )
        byte_planes = np.frombuffer(
            zstandard.decompress(packed[8 + dictionary.nbytes :]), np.uint8
        )
        codes, *lower_planes = byte_planes.reshape(_code_bytes(len(dictionary)), -1)
        codes = codes.astype(np.intp)
        for plane in lower_planes:
            codes <<= 8
            codes |= plane
        codes -= 1
        codes[np.flatnonzero(codes < 0)] = np.arange(len(dictionary))
        *words, numbers = dictionary[codes].reshape(order + 1, -1)
        return cls(words, numbers)

    @classmethod
    def once(cls, words: Sequence[np.ndarray]) -> Grams:
        return cls(words, np.ones(len(words[0]), np.int64))

    @classmethod
    def joined(cls, parts: Sequence[Grams]) -> Grams:
        words = [
            np.concatenate(arrays) for arrays in zip(*(part.words for part in parts))
        ]
        return cls(words, np.concatenate([part.numbers for part in parts]))

    def __len__(self) -> int:
        return len(self.numbers)

    @property
    def pivots(self) -> np.ndarray:
        """The second-to-last word of each n-gram, or the only word of a unigram."""
        return self.words[-2:][0]

    def take(self, indices: np.ndarray) -> Grams:
        return Grams([word[indices] for word in self.words], self.numbers[indices])

    def where(self, mask: np.ndarray) -> Grams:
        return self.take(np.flatnonzero(mask))

    def summed(self) -> tuple[Grams, np.ndarray]:
        """Sum `numbers` per distinct n-gram in first-seen order, and return inverse indices too."""
        codes, unique_keys = pd.factorize(gram_keys(self.words))
        indices = np.empty(len(unique_keys), np.int64)
        indices[codes] = np.arange(len(codes))
        sums = np.bincount(codes, self.numbers).astype(np.int64)
        return Grams([word[indices] for word in self.words], sums), codes

    def packed(self) -> bytes:
        """Serialize with dictionary encoding, because hashes do not compress.

        A value's first occurrence has code zero. Codes are compressed as byte planes, high first.
        """
        codes, dictionary = pd.factorize(np.concatenate([*self.words, self.numbers]))
        codes = codes.astype(np.uint32) + 1
        codes[1:] *= codes[1:] <= np.maximum.accumulate(codes)[:-1]
        codes[:1] = 0
        shifts = range(8 * _code_bytes(len(dictionary)) - 8, -1, -8)
        byte_planes = b"".join(
            (codes >> shift).astype(np.uint8).tobytes() for shift in shifts
        )
        header = len(dictionary).to_bytes(8, "little")
        return b"".join(
            [
                header,
                dictionary.astype("<i8").tobytes(),
                zstandard.compress(byte_planes, 1),
            ]
        )


@dataclass(frozen=True)
class Sharding:
    """A sharding plan: the number of `shards`, the hot pivots to `split`, and `parts` per pivot."""

    shards: int
    split: pd.Index
    parts: np.ndarray

    @classmethod
    def for_text(
        cls, texts: DataFrame, size: int, order: int, num_shards: int
    ) -> Sharding:
        """Split the pivots that exceed one shard in a sample. Sampling does not affect results."""
        pivot_counts = {}
        if order > 1:
            counts_df = sample_texts(texts, size).mapInArrow(
                _count_pivots, "pivot bigint, n bigint"
            )
            totals_df = counts_df.rollup("pivot").agg(F.sum("n").alias("n"))
            pivot_counts = dict(totals_df.orderBy(F.desc("n")).take(num_shards + 1))
        grams_per_shard = (pivot_counts.pop(None, None) or 1) / num_shards
        split_counts = {
            word: math.ceil(2 * n / grams_per_shard)
            for word, n in pivot_counts.items()
            if n > grams_per_shard
        }
        hot_pivots = pd.Index(np.array(list(split_counts), np.int64))
        return cls(
            num_shards, hot_pivots, np.array(list(split_counts.values()), np.int64)
        )

    def is_split(self, grams: Grams) -> np.ndarray:
        mask = np.zeros(len(grams), bool)
        mask[self._split_among(grams.pivots)[0]] = True
        return mask

    def shard_of(self, grams: Grams) -> np.ndarray:
        shard_ids = ((grams.pivots.view(np.uint64) >> 32) * self.shards >> 32).view(
            np.int64
        )
        split_idx, split_counts = self._split_among(grams.pivots)
        salt = grams.words[-1][split_idx]
        if len(grams.words) > 2:
            previous_words = grams.words[-3][split_idx]
            salt = np.where(previous_words == BLANK, salt, previous_words)
        shard_ids[split_idx] = (
            shard_ids[split_idx] + salt % split_counts
        ) % self.shards
        return shard_ids

    def within(self, shard_range: range, parts: Iterable[Grams]) -> Iterator[Grams]:
        """Yield the n-grams assigned to `shard_range`, in batches of roughly equal size."""
        buffer, num_buffered = [], 0
        for part in parts:
            shard_ids = self.shard_of(part)
            buffer.append(
                part.where(
                    (shard_ids >= shard_range.start) & (shard_ids < shard_range.stop)
                )
            )
            num_buffered += len(buffer[-1])
            if num_buffered >= min(len(shard_range) * _GRAMS_PER_ROW, _GRAMS_PER_BATCH):
                yield Grams.joined(buffer)
                buffer, num_buffered = [], 0
        if num_buffered:
            yield Grams.joined(buffer)

    def rows(self, grams: Grams) -> pa.RecordBatch:
        """Serialize to one `PACKED_GRAMS_SCHEMA` row per shard, preserving n-gram order."""
        shard_ids = self.shard_of(grams).astype(np.min_scalar_type(self.shards))
        sort_idx = np.argsort(shard_ids, kind="stable")
        starts, _ = find_runs(shard_ids[sort_idx])
        packed = [
            grams.take(indices).packed() for indices in np.split(sort_idx, starts[1:])
        ]
        return pa.record_batch(
            {"shard": shard_ids[sort_idx[starts]].astype(np.int32), "grams": packed}
        )

    @cached_property
    def _low_bits(self) -> np.ndarray:
        """A prefilter on the low 16 bits of the split pivots, so most words skip the lookup."""
        return np.bincount(self.split.to_numpy() & 0xFFFF, minlength=1 << 16) > 0

    def _split_among(self, pivots: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices of the split pivots and the number of parts for each."""
        candidate_idx = np.flatnonzero(self._low_bits[pivots & 0xFFFF])
        lookup_idx = self.split.get_indexer(pivots[candidate_idx])
        return candidate_idx[lookup_idx >= 0], self.parts[lookup_idx[lookup_idx >= 0]]


def merged(parts: Iterable[Grams], order: int) -> Grams:
    """Aggregate counts incrementally, so memory scales with the number of distinct n-grams."""
    buffer = [Grams.once([np.empty(0, np.int64)] * order)]
    num_pending = 0
    for part in parts:
        if num_pending > max(_GRAMS_PER_BATCH, len(buffer[0])):
            buffer = [Grams.joined(buffer).summed()[0]]
            num_pending = 0
        buffer.append(part)
        num_pending += len(part)
    return Grams.joined(buffer).summed()[0]


def plan_passes(shard_bytes: np.ndarray, target_passes: int) -> list[range]:
    """Group the shards into one range per pass, balanced by each shard's text size.

    Small inputs use fewer than `target_passes`. Thousands of shards use up to twice as many,
    because their rows hold too few n-grams to compress well.
    """
    total_bytes = max(shard_bytes.sum(), 1)
    max_passes = round(
        target_passes * np.interp(math.log2(len(shard_bytes)), [6, 12], [1, 2])
    )
    num_passes = min(math.ceil(total_bytes / TEXT_BYTES_PER_PASS), max_passes)
    midpoints = np.cumsum(shard_bytes) - shard_bytes / 2
    starts, lengths = find_runs(
        np.minimum(midpoints * num_passes // total_bytes, num_passes - 1)
    )
    return [range(start, start + length) for start, length in zip(starts, lengths)]


def sample_texts(texts: DataFrame, size: int) -> DataFrame:
    """Sample up to roughly `_SAMPLED_BYTES` of the texts, given their total `size` in bytes."""
    return texts.sample(min(1.0, _SAMPLED_BYTES / max(size, 1)), seed=0)


def _code_bytes(dictionary_size: int) -> int:
    return max(math.ceil(dictionary_size.bit_length() / 8), 1)


def _count_pivots(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for block in iter_blocks(batches):
        (pivots, _), _ = gram_words(Texts.of(block["text"]), 2)
        yield pa.record_batch(
            list(np.unique(pivots, return_counts=True)), ["pivot", "n"]
        )
