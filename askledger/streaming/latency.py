"""Response latency per turn, from request and response events that may arrive out of order."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from askledger.operators.reshaping import first_per_key
from askledger.operators.traces import (
    has_valid_latency,
    turn_aggregates,
    turn_events,
    with_latency,
)
from askledger.schemas import TRACKED_TURN_SCHEMA
from askledger.sources.tables import Table, TableSpec
from askledger.streaming.batches import start_foreach_batch

TURNS_TABLE = TableSpec(TRACKED_TURN_SCHEMA, "written_at", monthly=True)


def start_trace_latency(
    logs: DataFrame,
    table_path: str,
    checkpoint_path: str,
    every: timedelta | None = None,
) -> StreamingQuery:
    """Maintain a `TURNS_TABLE` with the latest request and response for each trace.

    Upserts are merge-on-read: each batch appends its updated traces with its `batch_id`, and the
    row with the highest `batch_id` is a trace's current version. Only changed rows are written,
    regardless of table size; `compact_trace_latency` removes superseded rows.

    The state store holds one fixed-size row per trace and never expires it, since an arbitrarily
    late event may update a turn; on a cluster, use the RocksDB state store. The table and the
    checkpoint are coupled: to start from scratch, use new paths for both.
    """
    turns = turn_events(logs).groupBy("trace").agg(*turn_aggregates())

    def append_updates(batch_df: DataFrame, batch_id: int) -> None:
        version_columns = {
            "batch_id": F.lit(batch_id).cast("long"),
            "written_at": F.current_timestamp(),
        }
        Table(logs.sparkSession, table_path, TURNS_TABLE).append(
            batch_df.withColumns(version_columns)
        )

    return start_foreach_batch(turns, append_updates, checkpoint_path, every)


def read_trace_latency(spark: SparkSession, table_path: str) -> DataFrame:
    """Return the turns completed so far with their latency, excluding negative latencies."""
    turns = _read_latest_per_trace(Table(spark, table_path, TURNS_TABLE)).where(
        has_valid_latency()
    )
    return with_latency(turns.select("trace", "agent_id", "request_ts", "response_ts"))


def compact_trace_latency(spark: SparkSession, table_path: str) -> int:
    """Keep only the latest row per trace and return the row count. Safe while the stream is running."""
    table = Table(spark, table_path, TURNS_TABLE)
    with table.locked():
        return table.replace(_read_latest_per_trace(table)).count()


def _read_latest_per_trace(table: Table) -> DataFrame:
    return first_per_key(table.read(), ["trace"], [F.desc("batch_id")])
