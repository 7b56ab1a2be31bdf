"""Exact top-k search by integer inner product, using term-at-a-time scoring.

Queries and candidates are partitioned into blocks, with one task per pair of blocks. Each task
builds an inverted index of its candidates, with one posting list per term (vector component).
Every non-zero query term adds its weighted postings to a dense score array, from which a partial
sort selects the top k. The per-block results are then merged.
"""

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from askledger.llm.arrays import (
    lengths_to_offsets,
    parent_indices,
    concat_ranges,
    find_runs,
)
from askledger.llm.shards import per_shard

COMPONENTS_PER_BLOCK = 1 << 20

_MAX_SCORE = 2**63 - 1


def quantise(vector: Column, scale: int) -> Column:
    """Map each component to `floor(scale * x)`, or null if it is non-finite or overflows a long."""

    def quantise_component(value: Column) -> Column:
        scaled = value.cast("double") * scale
        return F.when(F.abs(scaled) < float(_MAX_SCORE), F.floor(scaled))

    return F.transform(vector, quantise_component)


def exact_top_k(
    queries: DataFrame,
    candidates: DataFrame,
    k: int = 10,
    block_components: int = COMPONENTS_PER_BLOCK,
) -> DataFrame:
    """Return each query's top `k` inner products as `query_id`, `rank`, `vec_id` and `score`.

    Both inputs need an integer `vec_id` and an integer array `vector`; other columns are ignored.
    Self-matches by id are excluded, and ties go to the smaller id. Shorter vectors are treated as
    zero-padded. Rows with a null id, vector or component are dropped. Rows that share an id are
    treated as one item, which takes the highest score of its vectors.
    Scores are exact, but are clamped to the range of a long.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    queries, candidates = _filter_valid_vectors(queries), _filter_valid_vectors(
        candidates
    )
    height, width = (
        math.ceil(
            (df.agg(F.sum(F.size("vector") + 1)).first()[0] or 1) / block_components
        )
        for df in (queries, candidates)
    )
    width = max(
        width, math.ceil(queries.sparkSession.sparkContext.defaultParallelism / height)
    )
    # Replicate each query across one row of the task grid, and each candidate down one column.
    row_start = F.pmod(F.hash("vec_id"), F.lit(height)) * width
    column_start = F.pmod(F.hash("vec_id"), F.lit(width))
    query_shards = F.sequence(row_start, row_start + width - 1)
    candidate_shards = F.sequence(column_start, F.lit(height * width - 1), F.lit(width))
    grid = queries.withColumns(
        {"is_query": F.lit(True), "shard": F.explode(query_shards)}
    ).union(
        candidates.withColumns(
            {"is_query": F.lit(False), "shard": F.explode(candidate_shards)}
        )
    )
    schema = "query_id bigint, vec_id bigint, score bigint"
    matches = per_shard(grid, height * width, partial(_search_block, k), schema)
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    return matches.select("query_id", rank.alias("rank"), "vec_id", "score").where(
        f"rank <= {k}"
    )


def _filter_valid_vectors(rows: DataFrame) -> DataFrame:
    typed = rows.select(
        F.col("vec_id").cast("long"), F.col("vector").cast("array<long>")
    )
    return typed.where(
        F.col("vec_id").isNotNull() & F.forall("vector", lambda x: x.isNotNull())
    )


class _SparseRows:
    """Sparse vectors in coordinate (COO) format, sorted by id, with the row range of each id."""

    def __init__(self, rows: pa.RecordBatch) -> None:
        rows = rows.sort_by("vec_id")
        lengths = rows["vector"].value_lengths().to_numpy()
        weights = rows["vector"].flatten().to_numpy()
        nonzero = weights != 0
        self.size = len(rows)
        self.row = parent_indices(lengths)[nonzero]
        self.term = concat_ranges(0, lengths)[nonzero]
        self.weight = weights[nonzero]
        self.first_rows, self.rows_per_id = find_runs(rows["vec_id"].to_numpy())
        self.ids = rows["vec_id"].to_numpy()[self.first_rows]
        squared_norms = np.bincount(self.row, np.square(self.weight, dtype=float), 1)
        self.largest_norm = math.sqrt(squared_norms.max())

    def postings(self, dtype: type) -> dict[int, tuple[np.ndarray | slice, np.ndarray]]:
        """Map each term to its rows and weights, using a dense column for terms in most rows."""
        order = np.argsort(self.term, kind="stable")
        posting_lists = {}
        for start, length in zip(*find_runs(self.term[order])):
            entries = order[start : start + length]
            rows = self.row[entries]
            weights = self.weight[entries].astype(dtype)
            if 2 * length > self.size:
                dense_weights = np.zeros(self.size, dtype)
                dense_weights[rows] = weights
                rows, weights = slice(None), dense_weights
            posting_lists[int(self.term[entries[0]])] = rows, weights
        return posting_lists


def _search_block(
    k: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    rows = pa.concat_batches(list(batches))
    queries = _SparseRows(rows.filter(rows["is_query"]))
    candidates = _SparseRows(rows.filter(pc.invert(rows["is_query"])))
    # The product of the norms bounds every partial sum; use it to pick the narrowest exact dtype.
    score_bound = max(queries.largest_norm, 1) * max(candidates.largest_norm, 1)
    dtype = (
        np.int32 if score_bound < 2**30 else np.int64 if score_bound < 2**62 else object
    )
    postings = candidates.postings(dtype)
    offsets = lengths_to_offsets(np.bincount(queries.row, minlength=queries.size))

    def score_query(row: int) -> np.ndarray:
        scores = np.zeros(candidates.size, dtype)
        entries = slice(offsets[row], offsets[row + 1])
        for term, weight in zip(
            queries.term[entries].tolist(), queries.weight[entries].tolist()
        ):
            if term in postings:
                candidate_rows, weights = postings[term]
                scores[candidate_rows] += weight * weights
        if dtype is object:
            scores = scores.clip(-_MAX_SCORE - 1, _MAX_SCORE)
        return scores.astype(np.int64)

    matches = [np.empty((3, 0), np.int64)]
    for query_id, first_row, num_rows in zip(
        queries.ids, queries.first_rows, queries.rows_per_id
    ):
        scores = score_query(first_row)
        for row in range(first_row + 1, first_row + num_rows):
            scores = np.maximum(scores, score_query(row))
        if len(candidates.ids) < candidates.size:
            scores = np.maximum.reduceat(scores, candidates.first_rows)
        non_self_mask = candidates.ids != query_id
        ids, scores = candidates.ids[non_self_mask], scores[non_self_mask]
        top_idx = _top_k_indices(scores, k)
        matches.append(
            np.stack([np.full(len(top_idx), query_id), ids[top_idx], scores[top_idx]])
        )
    yield pa.record_batch(
        list(np.concatenate(matches, axis=1)), ["query_id", "vec_id", "score"]
    )


def _top_k_indices(scores: np.ndarray, k: int) -> np.ndarray:
    """Return the indices of the `k` highest scores, breaking ties by lowest index."""
    if len(scores) <= k:
        return np.arange(len(scores))
    kth_score = np.partition(scores, -k)[-k]
    above_kth = np.flatnonzero(scores > kth_score)
    return np.append(
        above_kth, np.flatnonzero(scores == kth_score)[: k - len(above_kth)]
    )
