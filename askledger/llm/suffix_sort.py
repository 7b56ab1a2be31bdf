"""Deep-shallow suffix sorting, based on Manzini and Ferragina (2004).

Multikey quicksort orders the suffixes by their leading bytes. Groups that remain tied share a long
prefix that a comparison sort would scan repeatedly, so each is sorted with a blind trie, which
inspects only the branching positions and scans each suffix once.
"""

from collections.abc import Sequence

import numpy as np

from askledger.llm.arrays import parent_indices, concat_ranges

SHALLOW_DEPTH = 16

# End-of-suffix sentinel; sorts before every byte value.
_END = -1


def deep_shallow_sort(suffixes: Sequence[bytes]) -> np.ndarray:
    """Return the indices that sort the suffixes lexicographically."""
    prefix_keys = (
        to_padded_matrix(suffixes, SHALLOW_DEPTH).view(">u8").astype(np.uint64)
    )
    order, ties = _multikey_quicksort(prefix_keys)
    result = order.tolist()
    for start, size in ties:
        result[start : start + size] = _blind_trie_sort(
            suffixes, result[start : start + size]
        )
    return np.array(result, np.int64)


def to_padded_matrix(strings: Sequence[bytes], width: int) -> np.ndarray:
    """Return a byte matrix with one row per string, truncated or zero-padded to `width`."""
    return np.array(strings, f"S{width}").view(np.uint8).reshape(len(strings), width)


def _multikey_quicksort(keys: np.ndarray) -> tuple[np.ndarray, list[tuple[int, int]]]:
    """Return the row sort order of `keys` and the (start, size) of each group of equal rows.

    Each pass partitions all unsorted groups at once into rows less than, equal to and greater than
    a pivot key. The equal partition advances to the next key column.
    """
    order, ties = np.arange(len(keys)), []
    starts = np.array([0])
    sizes = np.array([len(keys)])
    depths = np.array([0])
    rng = np.random.default_rng(0)
    while True:
        is_tied = (sizes > 1) & (depths == keys.shape[1])
        ties += zip(starts[is_tied].tolist(), sizes[is_tied].tolist())
        is_unsorted = (sizes > 1) & ~is_tied
        if not is_unsorted.any():
            return order, ties
        starts = starts[is_unsorted]
        sizes = sizes[is_unsorted]
        depths = depths[is_unsorted]
        group_ids = parent_indices(sizes)
        positions = concat_ranges(starts, sizes)
        pivots = keys[order[starts + rng.integers(sizes)], depths][group_ids]
        values = keys[order[positions], depths[group_ids]]
        partition_ids = 3 * group_ids + (values >= pivots) + (values > pivots)
        order[positions] = order[positions[np.argsort(partition_ids, kind="stable")]]
        partition_sizes = np.bincount(partition_ids, minlength=3 * len(sizes)).reshape(
            -1, 3
        )
        starts = (
            starts[:, None] + partition_sizes.cumsum(axis=1) - partition_sizes
        ).ravel()
        sizes = partition_sizes.ravel()
        depths = (depths[:, None] + [0, 1, 0]).ravel()


def _blind_trie_sort(suffixes: Sequence[bytes], indices: list[int]) -> list[int]:
    """Sort suffix indices using a blind trie, which stores no edge labels.

    An internal node is `(depth, {byte: child})`, and a leaf lists the indices of equal suffixes.
    """
    dummy_root: dict = {_END: [indices[0]]}
    for index in indices[1:]:
        suffix, node, path = suffixes[index], dummy_root[_END], [(dummy_root, _END)]
        while type(node) is tuple:
            depth, children = node
            branch = _byte_at(suffix, depth)
            if branch not in children:
                branch = next(iter(children))
            node = children[branch]
            path.append((children, branch))
        leaf_suffix = suffixes[node[0]]
        if suffix == leaf_suffix:
            node.append(index)
            continue
        lcp = _common_prefix_length(suffix, leaf_suffix)
        for parent, branch in path:
            node = parent[branch]
            if type(node) is list or node[0] >= lcp:
                break
        if type(node) is list or node[0] > lcp:
            node = parent[branch] = (lcp, {_byte_at(leaf_suffix, lcp): node})
        node[1][_byte_at(suffix, lcp)] = [index]

    sorted_indices, stack = [], [dummy_root[_END]]
    while stack:
        node = stack.pop()
        if type(node) is list:
            sorted_indices += node
        else:
            stack += [node[1][branch] for branch in sorted(node[1], reverse=True)]
    return sorted_indices


def _byte_at(suffix: bytes, depth: int) -> int:
    return suffix[depth] if depth < len(suffix) else _END


def _common_prefix_length(first: bytes, second: bytes) -> int:
    length = min(len(first), len(second))
    diff_bits = int.from_bytes(first[:length]) ^ int.from_bytes(second[:length])
    return length - (diff_bits.bit_length() + 7) // 8
