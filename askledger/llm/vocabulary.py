"""An open vocabulary that identifies words by 64-bit hash and combines hashes into n-gram keys."""

from collections.abc import Sequence

import numpy as np

from askledger.llm.arrays import lengths_to_offsets, concat_ranges, mix_hash64
from askledger.llm.texts import Texts, Words

START, END = mix_hash64(np.array([1, 2])).view(np.int64).tolist()

# Must be odd so that each of up to 64 n-gram positions gets a distinct bit rotation.
_ROTATION_BITS = 21
MAX_ORDER = 63


def gram_words(texts: Texts, order: int) -> tuple[list[np.ndarray], np.ndarray]:
    """Return the n-grams ending at each word or END token, and the n-gram count per text.

    N-grams are returned as one array of word hashes per position. Texts are left-padded with START,
    and hashing is sensitive to case and punctuation.
    """
    words = Words(texts)
    offsets = lengths_to_offsets(words.counts + order)
    hashes = np.full(offsets[-1], START, np.int64)
    is_token = np.ones(offsets[-1], bool)
    is_token[concat_ranges(offsets[:-1], np.full(len(texts), order - 1))] = False
    hashes[is_token] = np.insert(words.hashes().view(np.int64), words.bounds[1:], END)
    is_start = is_token[order - 1 :]
    return [
        hashes[pos : pos + len(is_start)][is_start] for pos in range(order)
    ], words.counts + 1


def gram_keys(word_hashes: Sequence[np.ndarray]) -> np.ndarray:
    """Combine per-position word hashes into a 64-bit key for each n-gram."""
    key = word_hashes[0].view(np.uint64)
    for hashes in word_hashes[1:]:
        key = (key << _ROTATION_BITS | key >> 64 - _ROTATION_BITS) ^ hashes.view(
            np.uint64
        )
    return key.view(np.int64)
