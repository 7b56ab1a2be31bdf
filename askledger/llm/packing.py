"""Pack pieces of token ids into as few fixed-length training sequences as possible.

Only a length histogram is collected to the driver. The plan built from it maps rank ranges to
sequences for each length, and each piece is assigned by its rank among pieces of the same length.
"""

from itertools import accumulate, groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from askledger.llm.frames import wrap_passthrough, unwrap_passthrough
from askledger.llm.packing_plan import Pattern, plan_packing
from askledger.llm.shards import shuffle_partitions
from askledger.llm.staging import stored
from askledger.operators.reshaping import broadcast_if_small

PIECES_PER_BUCKET = 20_000

# Pieces with a rank in [`first_rank`, `end_rank`) fill consecutive sequences from
# `first_sequence`, with `each` pieces per sequence starting at `first_offset`.
_SLOT_COLUMNS = [
    "length",
    "first_rank",
    "end_rank",
    "first_sequence",
    "each",
    "first_offset",
]


def pack_pieces(pieces: DataFrame, capacity: int = 2048) -> DataFrame:
    """Assign each piece a `sequence_id` (consecutive from 0) and an `offset` in that sequence.

    Expects `doc_id`, `piece` and a `length` from 1 to `capacity`, as produced by `token_pieces`;
    any other length raises ValueError. Pieces of equal length are ordered deterministically by
    their ids, which may be null, and duplicate rows are assigned separately. Empty input produces
    no sequences. All columns pass through, but existing `sequence_id` and `offset` columns are
    overwritten.
    """
    keys = {
        "length": F.col("length").cast("long"),
        "id": F.col("doc_id"),
        "piece": F.col("piece"),
    }
    keyed_pieces = stored(wrap_passthrough(pieces, **keys))
    valid_length = F.when(F.col("length").between(1, capacity), F.col("length"))
    histogram = dict(keyed_pieces.groupBy(valid_length).count().collect())
    if None in histogram:
        raise ValueError(
            f"{histogram[None]} pieces have no length from 1 to {capacity}"
        )
    slots = _slots(pieces.sparkSession, plan_packing(histogram, capacity))
    rank_in_slot = F.col("rank") - F.col("first_rank")
    assigned = (
        _rank_within_length(keyed_pieces, histogram, capacity)
        .join(broadcast_if_small(slots), "length")
        .where((rank_in_slot >= 0) & (F.col("rank") < F.col("end_rank")))
        .withColumn(
            "sequence_id", F.expr("first_sequence + (rank - first_rank) div each")
        )
        .withColumn(
            "offset",
            F.col("first_offset") + rank_in_slot % F.col("each") * F.col("length"),
        )
    )
    return unwrap_passthrough(assigned, "sequence_id", "offset")


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per sequence: concatenated `ids`, plus its pieces' `doc_ids` and `offsets`."""
    pieces = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "ids")))
    ids = F.aggregate("pieces.ids", F.lit(b""), lambda acc, x: F.concat(acc, x))
    return (
        packed.groupBy("sequence_id")
        .agg(pieces.alias("pieces"))
        .select(
            "sequence_id",
            ids.alias("ids"),
            F.col("pieces.doc_id").alias("doc_ids"),
            F.col("pieces.offset").alias("offsets"),
        )
    )


def _rank_within_length(
    pieces: DataFrame, histogram: dict[int, int], capacity: int
) -> DataFrame:
    """Add each piece's `rank` within its length. Frequent lengths are bucketed to avoid skew."""
    target_size = (
        sum(histogram.values()) // (4 * shuffle_partitions(pieces.sparkSession)) + 1
    )
    buckets_per_length = [
        histogram.get(n, 0) // min(target_size, PIECES_PER_BUCKET) + 1
        for n in range(capacity + 1)
    ]
    n_buckets = F.from_json(F.lit(str(buckets_per_length)), "array<bigint>")[
        F.col("length")
    ]
    pieces = pieces.withColumn("lot", F.pmod(F.xxhash64("id", "piece"), n_buckets))
    running_count = F.sum("count").over(Window.partitionBy("length").orderBy("lot"))
    bucket_offsets = stored(
        pieces.groupBy("length", "lot")
        .count()
        .select("length", "lot", (running_count - F.col("count")).alias("rank"))
    )
    rank_in_bucket = F.row_number().over(
        Window.partitionBy("length", "lot").orderBy("id", "piece")
    )
    with_offsets = pieces.join(broadcast_if_small(bucket_offsets), ["length", "lot"])
    return with_offsets.withColumn("rank", F.col("rank") + rank_in_bucket - 1)


def _slots(spark: SparkSession, plan: list[Pattern]) -> DataFrame:
    slots, next_rank = [], {}
    for pattern, first_sequence in zip(
        plan, accumulate((p.copies for p in plan), initial=0)
    ):
        offset = 0
        for length, group in groupby(sorted(pattern.lengths, reverse=True)):
            per_sequence = len(list(group))
            first_rank = next_rank.get(length, 0)
            next_rank[length] = first_rank + per_sequence * pattern.copies
            slots.append(
                (
                    length,
                    first_rank,
                    next_rank[length],
                    first_sequence,
                    per_sequence,
                    offset,
                )
            )
            offset += per_sequence * length
    columns = np.array(slots, np.int64).reshape(-1, len(_SLOT_COLUMNS)).T
    return spark.createDataFrame(pa.table(list(columns), _SLOT_COLUMNS))
