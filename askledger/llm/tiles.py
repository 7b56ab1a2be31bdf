"""Exact n-gram set overlap between tiles of a few hundred texts, using matrix multiplication."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa

from askledger.llm.arrays import parent_indices, find_runs
from askledger.llm.minhash import word_grams
from askledger.llm.shards import serialize_records, deserialize_records
from askledger.llm.texts import Texts

TILE_TYPE = pa.struct(
    {
        **dict.fromkeys(["nodes", "copies", "sizes"], pa.list_(pa.int64())),
        **dict.fromkeys(["grams", "entries"], pa.binary()),
    }
)

_MATRIX_CELLS = 1 << 22
_STEP_DTYPE = np.dtype("i4")


@dataclass(frozen=True)
class Tile:
    """Dictionary-encoded n-gram sets for a group of nodes.

    Node `i` represents `copies[i]` documents. Its n-grams are the next `sizes[i]` values of
    `grams[entries]`.
    """

    nodes: np.ndarray
    copies: np.ndarray
    sizes: np.ndarray
    grams: np.ndarray
    entries: np.ndarray

    @classmethod
    def of(
        cls, nodes: np.ndarray, copies: np.ndarray, texts: Texts, ngram_size: int
    ) -> Tile:
        ngrams, counts = word_grams(texts, ngram_size)
        codes, ngrams = pd.factorize(ngrams)
        pairs = np.sort(parent_indices(counts) << 32 | codes)
        node_idx, entries = np.divmod(pairs[find_runs(pairs)[0]], 1 << 32)
        return cls(
            nodes, copies, np.bincount(node_idx, minlength=len(nodes)), ngrams, entries
        )

    @classmethod
    def from_row(cls, row: dict) -> Tile:
        node_arrays = (
            np.array(row[name], np.int64) for name in ("nodes", "copies", "sizes")
        )
        entries = np.cumsum(deserialize_records([row["entries"]], _STEP_DTYPE))
        return cls(*node_arrays, np.frombuffer(row["grams"], np.uint64), entries)

    def to_row(self) -> dict:
        """Serialize to `TILE_TYPE`. Entries are mostly consecutive, so deltas compress well."""
        deltas = np.diff(self.entries, prepend=0).astype(_STEP_DTYPE)
        return vars(self) | {
            "grams": self.grams.tobytes(),
            "entries": serialize_records(deltas),
        }

    def incidence(self, ngram_indices: np.ndarray) -> np.ndarray:
        """Build the incidence matrix of nodes (rows) and the selected n-grams (columns)."""
        columns = np.full(len(self.grams), len(ngram_indices))
        columns[ngram_indices] = np.arange(len(ngram_indices))
        matrix = np.zeros((len(self.nodes), len(ngram_indices) + 1), np.float32)
        matrix[parent_indices(self.sizes), columns[self.entries]] = 1
        return matrix[:, :-1]


def compare_tiles(left: Tile, right: Tile, threshold: float) -> Iterator[np.ndarray]:
    """Match nodes whose Jaccard similarity is at least `threshold`.

    Yields a three-row array per tile: the matched nodes, their matching document counts, and the
    smallest node id in each node's connected component. A self-comparison yields only one array.
    """
    overlap = _intersection_sizes(left, right)
    adjacency = overlap / (left.sizes[:, None] + right.sizes - overlap) >= threshold
    left_roots, right_roots = _find_component_roots(adjacency, left.nodes, right.nodes)
    if left is right:
        sides = [(left.nodes, adjacency @ left.copies - left.copies, left_roots)]
    else:
        sides = [
            (left.nodes, adjacency @ right.copies, left_roots),
            (right.nodes, left.copies @ adjacency, right_roots),
        ]
    for nodes, match_counts, roots in sides:
        yield np.stack([nodes, match_counts, roots])[:, match_counts > 0]


def _intersection_sizes(left: Tile, right: Tile) -> np.ndarray:
    """Compute pairwise intersection sizes between the left and right n-gram sets."""
    if left is right:
        left_idx = right_idx = np.flatnonzero(np.bincount(left.entries) > 1)
    else:
        _, left_idx, right_idx = np.intersect1d(
            left.grams, right.grams, True, return_indices=True
        )
    overlap = np.zeros((len(left.nodes), len(right.nodes)))
    step = _MATRIX_CELLS // max(overlap.shape)
    for start in range(0, len(left_idx), step):
        left_mat = left.incidence(left_idx[start : start + step])
        right_mat = (
            left_mat
            if left is right
            else right.incidence(right_idx[start : start + step])
        )
        overlap += left_mat @ right_mat.T
    if left is right:
        np.fill_diagonal(overlap, left.sizes)
    return overlap


def _find_component_roots(
    adjacency: np.ndarray, left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the smallest node id in the connected component of each left and right node."""
    sentinel = np.iinfo(np.int64).max
    while True:
        right = np.minimum(
            right, np.where(adjacency, left[:, None], sentinel).min(axis=0)
        )
        next_left = np.minimum(left, np.where(adjacency, right, sentinel).min(axis=1))
        if np.array_equal(next_left, left):
            return left, right
        left = next_left
