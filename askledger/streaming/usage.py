"""Streaming aggregation of daily usage per app from the archive."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from askledger.functions.ratios import total
from askledger.operators.activity import is_query, is_turn, parse_activity
from askledger.schemas import DAILY_USAGE_SCHEMA, ENTRY_KEY_COLUMNS
from askledger.sources.scratch import staging
from askledger.sources.tables import Table, TableSpec
from askledger.streaming.batches import start_foreach_batch
from askledger.vocabulary import DEFAULT_NAMING, LogNaming

USAGE_TABLE = TableSpec(DAILY_USAGE_SCHEMA, "day", monthly=True)

_MERGE_KEY = ("day", "engine_id")


def start_daily_usage(
    logs: DataFrame,
    table_path: str,
    checkpoint_path: str,
    every: timedelta | None = None,
    naming: LogNaming = DEFAULT_NAMING,
) -> StreamingQuery:
    """Maintain a `USAGE_TABLE` of query, turn and exact distinct user counts per day and app.

    Entries are deduplicated, even when `stream_archive` redelivers a compacted day. The state
    store holds the running counts plus one small row per query and per user and day, never a set,
    so the cost of a micro-batch is proportional to its size. Late data updates its day regardless
    of age. The table and checkpoint are coupled: to start over, use a new path for both.
    """
    queries = parse_activity(logs, naming, ["method", "engine_id", "user_id"]).where(
        is_query()
    )
    running_counts = (
        queries.select(*ENTRY_KEY_COLUMNS, *_MERGE_KEY, "user_id", "method")
        .dropDuplicates(list(ENTRY_KEY_COLUMNS))
        .withColumns({"batch_time": F.current_timestamp(), "is_turn": is_turn()})
        .groupingSets([_MERGE_KEY, (*_MERGE_KEY, "user_id")], *_MERGE_KEY, "user_id")
        .agg(
            F.count("*").alias("queries"),
            F.count_if("is_turn").alias("agent_calls"),
            (F.min("batch_time") == F.max("batch_time")).alias("is_new"),
        )
    )

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        # The max picks the app-level counts, which are never lower than any per-user count.
        app_usage_df = batch_df.groupBy(*_MERGE_KEY).agg(
            *_build_max_aggregations("queries", "agent_calls"),
            F.count(F.when(F.col("is_new"), F.col("user_id"))).alias("new_users"),
        )
        table = Table(logs.sparkSession, table_path, USAGE_TABLE)
        with staging(app_usage_df, table.spark) as updates_df, table.locked():
            partitions = table.partitions_of(updates_df)
            table.replace(
                _merge_usage(table.read(partitions), updates_df, batch_id), partitions
            )

    return start_foreach_batch(running_counts, upsert_batch, checkpoint_path, every)


def _merge_usage(
    existing_df: DataFrame, updates_df: DataFrame, batch_id: int
) -> DataFrame:
    """Merge updates idempotently: rows record their batch ID, so a retried batch adds no users."""
    last_batch_id = F.max("batch_id")
    active_users = total("active_users") + (
        F.when(last_batch_id == batch_id, 0)
        .when(
            last_batch_id > batch_id,
            F.raise_error("the usage table is ahead of its checkpoint"),
        )
        .otherwise(total("new_users"))
    )
    return (
        existing_df.unionByName(updates_df, allowMissingColumns=True)
        .groupBy(*_MERGE_KEY)
        .agg(
            *_build_max_aggregations("queries", "agent_calls"),
            active_users.alias("active_users"),
        )
        .withColumn("batch_id", F.lit(batch_id).cast("long"))
    )


def _build_max_aggregations(*columns: str) -> list[Column]:
    return [F.max(column).alias(column) for column in columns]
