"""Generic DataFrame transformations: rankings, shares, limits and rolling daily aggregates."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from askledger.functions.times import DAY, MICROSECOND

# Broadcast row limit. At a few dozen bytes per key, this amounts to tens of megabytes.
BROADCAST_ROWS = 1_000_000


def broadcast_if_small(df: DataFrame, fallback_hint: str | None = None) -> DataFrame:
    """Add a broadcast hint if `df` has at most `BROADCAST_ROWS` rows.

    Triggers a count and assumes fixed-width rows. Larger inputs get `fallback_hint` for the
    shuffle join; by default, Spark chooses the strategy.
    """
    if df.count() <= BROADCAST_ROWS:
        return F.broadcast(df)
    return df.hint(fallback_hint) if fallback_hint else df


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def combine_single_rows(*dfs: DataFrame) -> DataFrame:
    """Combine the columns of several single-row DataFrames into one row without a join."""
    unioned = union_by_name(dfs)
    return unioned.agg(*(F.max(column).alias(column) for column in unioned.columns))


def explode_computed_array(
    rows: DataFrame, array_col: str, output_col: str
) -> DataFrame:
    """Explode a computed array into `output_col`, with one row per element.

    Avoids a plain `explode`, for which Catalyst adds a size filter that recomputes the array.
    """
    exploded = rows.select(
        "*", F.posexplode_outer(array_col).alias("_position", output_col)
    )
    return exploded.where("_position IS NOT NULL").drop("_position")


def first_per_key(
    rows: DataFrame, key: Sequence[str], order: Sequence[Column | str]
) -> DataFrame:
    """Deduplicate by `key`, keeping the first row in `order`. Null keys compare equal.

    Spark also applies the rank filter before the shuffle, so each task emits only one row per key
    regardless of the number of duplicates.
    """
    row_number = F.row_number().over(Window.partitionBy(*key).orderBy(*order))
    return (
        rows.withColumn("_place", row_number).where(F.col("_place") == 1).drop("_place")
    )


def join_on_timestamp(rows: DataFrame, per_timestamp: DataFrame, how: str) -> DataFrame:
    """Join `rows` to an aggregate that has one row per `timestamp`.

    The join key is epoch microseconds rather than the column the aggregate is partitioned by.
    Both sides then come directly from a shuffle, which adaptive query execution requires in order
    to split skewed partitions.
    """
    micros = F.unix_micros("timestamp")
    lookup = per_timestamp.withColumn("_micros", micros).drop("timestamp")
    return (
        rows.withColumn("_micros", micros).join(lookup, "_micros", how).drop("_micros")
    )


def top_n(df: DataFrame, item_col: str, measure_col: str, n: int) -> DataFrame:
    """Return the top `n` rows ordered by descending measure, then ascending item (nulls last)."""
    return df.orderBy(F.desc(measure_col), F.asc_nulls_last(item_col)).limit(n)


def repartition_and_sort(rows: DataFrame, *order: Column | str) -> DataFrame:
    """Rebalance and then sort rows that are expensive to compute.

    A global sort reads its input twice, the first time to sample it. The extra shuffle lets both
    passes read the shuffle output instead of recomputing the rows.
    """
    return rows.hint("rebalance").orderBy(*order)


def sum_by_item(
    df: DataFrame, breakdown_name: str, item_col: str, measure_col: str
) -> DataFrame:
    """Sum a daily view's measure per item, returning `(breakdown, item, n)`."""
    totals = df.groupBy(F.col(item_col).alias("item")).agg(
        F.sum(measure_col).alias("n")
    )
    return totals.select(F.lit(breakdown_name).alias("breakdown"), "item", "n")


def with_share(
    df: DataFrame, measure_col: str, partition_cols: Sequence[str], output_col: str
) -> DataFrame:
    """Add each aggregated row's fraction of the total measure for its `partition_cols` group."""
    group_total = F.sum(measure_col).over(Window.partitionBy(*partition_cols))
    return df.withColumn(output_col, F.try_divide(F.col(measure_col), group_total))


def aggregate_trailing_days(
    daily_df: DataFrame, lookback_days: int, *aggregates: Column
) -> DataFrame:
    """Aggregate each `day` in the input together with the preceding `lookback_days` calendar days.

    The aggregates can reference `age`, the lag in days (0 for the current day). Each row is
    exploded to the days it contributes to, which avoids a single-partition window.
    """
    window_end_micros = F.unix_micros("day") + F.col("age") * (DAY // MICROSECOND)
    return (
        daily_df.withColumn(
            "age", F.explode(F.sequence(F.lit(0), F.lit(lookback_days)))
        )
        .groupBy(F.timestamp_micros(window_end_micros).alias("day"))
        .agg(*aggregates, F.min("age").alias("_least_age"))
        .where(F.col("_least_age") == 0)
        .drop("_least_age")
    )
