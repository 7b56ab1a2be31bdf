"""Word n-gram hashing, MinHash signatures, and LSH banding tuned for a target recall."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from askledger.llm.arrays import (
    lengths_to_offsets,
    concat_ranges,
    mix_hash64,
    window_hashes,
)
from askledger.llm.texts import Texts, Words


@dataclass(frozen=True)
class Banding:
    """LSH parameters: two texts are candidates if all `rows` MinHash values match in any band."""

    bands: int
    rows: int

    @classmethod
    def for_recall(cls, similarity: float, recall: float, max_hashes: int) -> Banding:
        """Return the most selective banding that reaches `recall` at the given `similarity`."""
        if not (0 < similarity <= 1 and 0 < recall < 1):
            raise ValueError("similarity must be in (0, 1] and recall in (0, 1)")
        for rows in range(max_hashes, 0, -1):
            for bands in range(1, max_hashes // rows + 1):
                if cls(bands, rows).recall(similarity) >= recall:
                    return cls(bands, rows)
        raise ValueError(f"{max_hashes} hashes cannot reach a recall of {recall}")

    def recall(self, similarity: float) -> float:
        return 1 - (1 - similarity**self.rows) ** self.bands

    def band_hashes(
        self, ngram_hashes: np.ndarray, ngram_counts: np.ndarray
    ) -> np.ndarray:
        """Return one row of band hashes for each text with at least one n-gram."""
        offsets = lengths_to_offsets(ngram_counts)[:-1][ngram_counts > 0]
        seeds = mix_hash64(np.arange(self.bands * self.rows)).reshape(
            self.bands, self.rows
        )
        base_hashes = (mix_hash64(ngram_hashes) >> 32).astype(np.uint32)
        permuted = np.empty_like(base_hashes)
        signatures = np.empty((self.bands, self.rows, len(offsets)), np.uint32)
        for index, multiplier in np.ndenumerate(seeds.astype(np.uint32) | 1):
            np.multiply(base_hashes, multiplier, out=permuted)
            np.minimum.reduceat(permuted, offsets, out=signatures[index])
        return mix_hash64(signatures + seeds[:, :, None]).sum(axis=1).T


def word_grams(texts: Texts, ngram_size: int) -> tuple[np.ndarray, np.ndarray]:
    """Return a flat array of 64-bit n-gram hashes and the number of n-grams in each text.

    Words are split on ASCII whitespace, and only A to Z are lowercased. A text with at least one
    word but fewer than `ngram_size` produces a single n-gram.
    """
    words = Words(texts.lower_ascii())
    padded_lengths = np.where(words.counts > 0, np.maximum(words.counts, ngram_size), 0)
    offsets = lengths_to_offsets(padded_lengths)
    word_hashes = np.zeros(offsets[-1], np.uint64)
    word_hashes[concat_ranges(offsets[:-1], words.counts)] = words.hashes()
    ngram_counts = np.maximum(padded_lengths - ngram_size + 1, 0)
    return (
        window_hashes(word_hashes, ngram_size)[
            concat_ranges(offsets[:-1], ngram_counts)
        ],
        ngram_counts,
    )
