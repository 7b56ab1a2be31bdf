"""Plan bin packing from a length histogram, using exact fits first and then best-fit decreasing.

Pieces of equal length are interchangeable, so a plan lists *patterns* of lengths and the number of
sequences using each. Its size depends on the capacity and is nearly independent of the piece count.
"""

from bisect import bisect_left, insort
from collections import Counter
from collections.abc import Mapping
from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True)
class Pattern:
    """A combination of piece `lengths` that is used by `copies` sequences."""

    lengths: tuple[int, ...]
    copies: int


def plan_packing(histogram: Mapping[int, int], capacity: int) -> list[Pattern]:
    """Return patterns covering every piece in `histogram`, a mapping of length to piece count.

    Each sequence starts with the longest available piece, then looks for up to three pieces that
    fill the remaining space exactly. If there are none, the longest piece that fits is added and
    the search repeats. Lengths that never reach an exact fit fall back to `best_fit`.
    """
    inventory = _PieceInventory(histogram, capacity)
    patterns = []
    residual = Counter()
    for length in sorted(histogram, reverse=True):
        while inventory.counts[length]:
            lengths = inventory.exact_pattern(length, capacity)
            if lengths is None:
                residual[length] = inventory.consume((length,))
            else:
                patterns.append(Pattern(lengths, inventory.consume(lengths)))
    return patterns + best_fit(residual, capacity)


def best_fit(histogram: Mapping[int, int], capacity: int) -> list[Pattern]:
    """Pack by best-fit decreasing: longest piece first, into the sequence with the tightest fit."""
    bins: list[tuple[int, tuple[int, ...], int]] = [
        (capacity, (), sum(histogram.values()))
    ]
    for length in sorted(histogram, reverse=True):
        n_remaining = histogram[length]
        while n_remaining:
            free_space, lengths, copies = bins.pop(bisect_left(bins, (length,)))
            per_sequence = min(free_space // length, n_remaining)
            n_filled = min(copies, n_remaining // per_sequence)
            insort(
                bins,
                (
                    free_space - per_sequence * length,
                    lengths + (length,) * per_sequence,
                    n_filled,
                ),
            )
            if n_filled < copies:
                insort(bins, (free_space, lengths, copies - n_filled))
            n_remaining -= per_sequence * n_filled
    return [Pattern(lengths, copies) for _, lengths, copies in bins if lengths]


class _PieceInventory:
    """Counts of unassigned pieces, with pairs and triples indexed by total length.

    Index entries are built lazily. Counts only decrease, so exhausted combinations are removed
    from the index permanently. Even splits are tried first, to save short pieces for filling
    later sequences.
    """

    def __init__(self, histogram: Mapping[int, int], capacity: int) -> None:
        self.counts = np.zeros(capacity + 1, np.int64)
        self.counts[list(histogram)] = list(histogram.values())
        self._by_sum: dict[tuple[int, int], list[int]] = {}

    def exact_pattern(self, first_length: int, capacity: int) -> tuple[int, ...] | None:
        """Return available lengths that start with `first_length` and sum to `capacity`, or None."""
        reserved = Counter([first_length])
        free_space = capacity - first_length
        while free_space:
            candidates = np.flatnonzero(self.counts[: free_space + 1])[::-1]
            longest = next(
                (int(n) for n in candidates if self.counts[n] > reserved[n]), None
            )
            if longest is None:
                return None
            for n_pieces in range(-(-free_space // longest), 4):
                if complement := self._complement(free_space, n_pieces, reserved):
                    return (*reserved.elements(), *complement)
            reserved[longest] += 1
            free_space -= longest
        return tuple(reserved.elements())

    def consume(self, lengths: tuple[int, ...]) -> int:
        """Remove as many copies of `lengths` as are available and return the number of copies."""
        required = Counter(lengths)
        copies = int(
            min(
                self.counts[length] // per_sequence
                for length, per_sequence in required.items()
            )
        )
        for length, per_sequence in required.items():
            self.counts[length] -= per_sequence * copies
        return copies

    def _complement(
        self, total: int, n_pieces: int, reserved: Counter
    ) -> tuple[int, ...] | None:
        """Find `n_pieces` available lengths that sum to `total`, excluding `reserved` pieces."""
        if n_pieces == 1:
            return (total,) if self.counts[total] > reserved[total] else None
        entry = self._entry(total, n_pieces)
        for index in reversed(range(len(entry))):
            shortest = entry[index]
            if not (
                self.counts[shortest]
                and self._is_indexed(total - shortest, n_pieces - 1)
            ):
                del entry[index]
            elif self.counts[shortest] > reserved[shortest]:
                reserved[shortest] += 1
                rest = self._complement(total - shortest, n_pieces - 1, reserved)
                reserved[shortest] -= 1
                if rest:
                    return (*rest, shortest)
        return None

    def _is_indexed(self, total: int, n_pieces: int) -> bool:
        return bool(
            self.counts[total] if n_pieces == 1 else self._entry(total, n_pieces)
        )

    def _entry(self, total: int, n_pieces: int) -> list[int]:
        """Return each combination's shortest length; the rest are indexed under their own sum."""
        if (total, n_pieces) not in self._by_sum:
            shortest = np.flatnonzero(self.counts[: total // n_pieces + 1])
            if n_pieces == 2:
                shortest = shortest[self.counts[total - shortest] > 0]
            self._by_sum[total, n_pieces] = shortest.tolist()
        return self._by_sum[total, n_pieces]
