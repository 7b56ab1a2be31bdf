"""DataFrame helpers shared by the operators: row ids, passthrough columns and prefix sums."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType, StructType

from askledger.llm.shards import shard_count
from askledger.llm.staging import Materializer, stored
from askledger.operators.reshaping import broadcast_if_small

ROWS_PER_RANGE = 2_000_000


def column(name: str) -> Column:
    """Reference a column by its literal name, even if the name contains dots."""
    return F.col("`" + name.replace("`", "``") + "`")


def wrap_passthrough(
    rows: DataFrame, *excluded_cols: str, **working_cols: Column
) -> DataFrame:
    """Nest all columns except `excluded_cols` in the `carried` struct, and add `working_cols`.

    This prevents name collisions between the caller's columns and an operator's internal columns.
    """
    passthrough_cols = [column(name) for name in rows.drop(*excluded_cols).columns]
    aliased_cols = [expr.alias(name) for name, expr in working_cols.items()]
    return rows.select(F.struct(*passthrough_cols).alias("carried"), *aliased_cols)


def passthrough_schema(rows: DataFrame, columns_ddl: str) -> StructType:
    """Return a schema with the `carried` struct followed by the fields in `columns_ddl`."""
    return StructType([rows.schema["carried"], *StructType.fromDDL(columns_ddl)])


def unwrap_passthrough(rows: DataFrame, *result_cols: str) -> DataFrame:
    """Flatten `carried` and append `result_cols`, which replace columns with the same names."""
    result_names = {name.lower() for name in result_cols}
    passthrough_names = [
        name
        for name in rows.schema["carried"].dataType.names
        if name.lower() not in result_names
    ]
    return rows.select(
        *[F.col("carried")[name].alias(name) for name in passthrough_names],
        *result_cols,
    )


def text_bytes() -> Column:
    return F.col("text").cast("binary")


def total_bytes(rows: DataFrame) -> int:
    return rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0


def with_row_ids(documents: DataFrame) -> DataFrame:
    """Return the documents as `carried`, binary `text` and a unique `row_id` in `doc_id` order.

    Unique, non-null integer ids are reused. Otherwise the rows are sorted and numbered once, so
    that each row is treated as a separate document: null ids sort last, and rows with duplicate
    ids are ordered by content hash.
    """
    df = wrap_passthrough(documents, "text", text=text_bytes())
    doc_id = F.col("carried.doc_id")
    if isinstance(documents.schema["doc_id"].dataType, IntegralType):
        num_rows, num_distinct_ids = documents.agg(
            F.count("*"), F.count_distinct("doc_id")
        ).first()
        if num_rows == num_distinct_ids:
            return df.withColumn("row_id", doc_id.cast("long"))
    # The partition id acts as a salt, spreading heavily duplicated rows across range partitions.
    sorted_df = df.withColumn("origin", F.spark_partition_id()).orderBy(
        doc_id.asc_nulls_last(), F.md5("text"), F.md5(F.to_json("carried")), "origin"
    )
    return stored(
        sorted_df.drop("origin").withColumn("row_id", F.monotonically_increasing_id())
    )


def with_prefix_sums(
    rows: DataFrame,
    order_cols: Sequence[str],
    weights: Mapping[str, Column],
    materialize: Materializer,
) -> DataFrame:
    """Add an exclusive prefix sum column for each of `weights`, ordered by `order_cols`.

    The input is read three times. It is range-partitioned and the partitions are summed in
    parallel, so only one row of totals per partition goes through a single task.
    """
    num_partitions = shard_count(rows.sparkSession, rows.count(), ROWS_PER_RANGE)
    partitioned_df = materialize(
        rows.repartitionByRange(num_partitions, *order_cols).withColumn(
            "range", F.spark_partition_id()
        )
    )
    totals_df = partitioned_df.groupBy("range").agg(
        *[F.sum(w).alias(name) for name, w in weights.items()]
    )
    global_window = Window.orderBy("range")
    partition_window = Window.partitionBy("range").orderBy(*order_cols)
    offsets_df = materialize(
        totals_df.withColumns(
            {name: _sum_preceding(F.col(name), global_window) for name in weights}
        )
    )
    prefix_sums = {
        name: F.col(name) + _sum_preceding(weight, partition_window)
        for name, weight in weights.items()
    }
    partitioned_df = partitioned_df.join(
        broadcast_if_small(offsets_df), "range"
    ).repartitionById(num_partitions, "range")
    return partitioned_df.withColumns(prefix_sums).drop("range")


def _sum_preceding(weight: Column, window: WindowSpec) -> Column:
    preceding_window = window.rowsBetween(Window.unboundedPreceding, -1)
    return F.coalesce(F.sum(weight).over(preceding_window), F.lit(0))
