"""Shard along a Hilbert curve, so that a filter on any clustering column can skip most files.

Each column is quantised into cells with roughly equal row counts. Consecutive cells on the curve
are adjacent, so a contiguous range of the curve is compact in all columns at once. Only DataFrame
operations are used, so no Python runs on the executors.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from askledger.llm.frames import (
    wrap_passthrough,
    column,
    unwrap_passthrough,
    with_prefix_sums,
)
from askledger.llm.staging import Materializer, stored, temporary_store


def text_size() -> Column:
    """Return the UTF-8 byte length of `text` plus one, so it is positive for empty or null text."""
    return F.coalesce(F.octet_length("text"), F.lit(0)).cast("long") + 1


def assign_shards(
    documents: DataFrame,
    dimensions: Sequence[str],
    num_shards: int,
    size: Column | None = None,
    ties: Sequence[str] = ("doc_id",),
    bits: int = 8,
) -> DataFrame:
    """Sort documents by Hilbert index over `dimensions` and split them into `num_shards` ranges.

    Shard row counts differ by at most one. Given a positive integer `size` column, such as
    `text_size()`, each shard is instead within one document of the mean size. A dimension can have
    any orderable type and is quantised into at most `2 ** bits` cells; nulls sort first.

    Adds `curve_index`, `shard` and `slot` (the zero-based row number within the shard), overwriting
    columns with those names. The `ties` columns break ties within a cell. A skewed cell can span
    shards, duplicate rows get distinct slots, and empty input produces empty output.
    Text, whether null or of any length, affects the result only through `size`.
    """
    if num_shards < 1 or bits > 16 or not 1 <= bits * len(dimensions) <= 63:
        raise ValueError(
            "need a shard, at most 16 bits for a dimension, and 1 to 63 for all"
        )
    axes = {f"axis_{n}": column(name) for n, name in enumerate(dimensions)}
    tie_breakers = {f"tie_{n}": column(name) for n, name in enumerate(ties)}
    weight = (F.lit(1) if size is None else F.greatest(size, F.lit(1))).cast("long")
    df = wrap_passthrough(
        documents, weight=weight, origin=F.spark_partition_id(), **axes, **tie_breakers
    )
    with temporary_store(documents.sparkSession) as materialize:
        boundaries = {
            f"{axis}_cuts": _quantile_boundaries(
                documents, axes[axis], bits, materialize
            )
            for axis in axes
        }
        cells = [_find_cell(F.col(axis), F.col(f"{axis}_cuts"), bits) for axis in axes]
        df = df.withColumns(
            {name: boundary_df.scalar() for name, boundary_df in boundaries.items()}
        )
        indexed_df = materialize(
            df.withColumn("curve_index", curve_index(cells, bits)).drop(
                *axes, *boundaries
            )
        )
        total_weight = indexed_df.agg(F.sum("weight")).first()[0] or 1
        order_cols = ["curve_index", *tie_breakers, "origin"]
        weights = {"position": F.lit(1), "weight_before": F.col("weight")}
        shard_id = F.expr(
            f"int(cast(weight_before as decimal(27)) * {num_shards} div {total_weight})"
        )
        sharded_df = stored(
            with_prefix_sums(indexed_df, order_cols, weights, materialize).withColumn(
                "shard", shard_id
            )
        )
    offsets_df = stored(
        sharded_df.groupBy("shard").agg(F.min("position").alias("first"))
    )
    numbered_df = sharded_df.join(offsets_df, "shard").withColumn(
        "slot", F.col("position") - F.col("first")
    )
    return unwrap_passthrough(numbered_df, "curve_index", "shard", "slot")


def write_shards(sharded_df: DataFrame, path: str) -> None:
    """Write the output of `assign_shards` to a new directory as Parquet, partitioned by shard."""
    sharded_df.orderBy("shard", "slot").write.partitionBy("shard").parquet(path)


def curve_index(cells: Sequence[Column], bits: int) -> Column:
    """Compute the Hilbert index of a point whose integer coordinates have `bits` bits each.

    Uses the transform of Skilling (2004): from the most significant bit down, each axis either
    inverts the lower bits of the first axis or swaps its own with them. The interleaved bits then
    form a Gray code, which is decoded by taking the running parity of the bits.
    """
    steps = F.sequence(F.lit(0), F.lit(bits * len(cells) - 1))

    def get_axis_and_bit(step: Column) -> tuple[Column, Column]:
        return step % len(cells), bits - 1 - (step / len(cells)).cast("int")

    def invert_or_swap(point: Column, step: Column) -> Column:
        axis, bit = get_axis_and_bit(step)
        low_bits_mask = F.call_function("shiftleft", F.lit(1), bit) - 1
        differing_bits = point[0].bitwiseXOR(point[axis]).bitwiseAND(low_bits_mask)

        def get_xor_mask(coord_idx: Column) -> Column:
            invert_mask = F.when(coord_idx == 0, low_bits_mask).otherwise(0)
            swap_mask = F.when(coord_idx.isin(0, axis), differing_bits).otherwise(0)
            return F.when(F.getbit(point[axis], bit) == 1, invert_mask).otherwise(
                swap_mask
            )

        return F.transform(
            point, lambda coord, coord_idx: coord.bitwiseXOR(get_xor_mask(coord_idx))
        )

    def decode_gray_code(point: Column) -> Column:
        def append_bit(acc: Column, step: Column) -> Column:
            axis, bit = get_axis_and_bit(step)
            return 2 * acc + (acc + F.getbit(point[axis], bit)) % 2

        return F.aggregate(steps, F.lit(0).cast("long"), append_bit)

    return F.aggregate(
        steps, F.array(*cells).cast("array<int>"), invert_or_swap, decode_gray_code
    )


def _quantile_boundaries(
    documents: DataFrame, value: Column, bits: int, materialize: Materializer
) -> DataFrame:
    """Return a single row containing a sorted array of (cell, minimum value) structs.

    Each value is assigned to a cell by the exact quantile of its mid-rank.
    """
    counts_df = materialize(documents.groupBy(value.alias("value")).count())
    num_rows = counts_df.agg(F.sum("count")).first()[0] or 1
    quantile = (F.col("before") + F.col("count") / 2) / num_rows
    return materialize(
        with_prefix_sums(counts_df, ["value"], {"before": F.col("count")}, materialize)
        .where(F.col("value").isNotNull())
        .groupBy(F.floor(quantile * (1 << bits)).alias("cell"))
        .agg(F.min("value").alias("least"))
        .agg(F.sort_array(F.collect_list(F.struct("cell", "least"))).alias("cuts"))
    )


def _find_cell(value: Column, boundaries: Column, bits: int) -> Column:
    """Find the cell containing `value` by binary search over `boundaries`."""

    def advance(idx: Column, step: Column) -> Column:
        return F.when(
            F.get(boundaries, idx + step)["least"] <= value, idx + step
        ).otherwise(idx)

    boundary_idx = F.aggregate(
        F.lit([1 << bit for bit in reversed(range(bits))]), F.lit(0), advance
    )
    return F.when(value.isNull(), 0).otherwise(F.get(boundaries, boundary_idx)["cell"])
