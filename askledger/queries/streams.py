"""Streaming metrics, computed by replaying a snapshot's logs through the streaming jobs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from askledger.operators.activity import FLAT_ACTIVITY_COLUMNS
from askledger.operators.inspections import FLAT_INSPECTION_COLUMNS
from askledger.operators.reshaping import union_by_name
from askledger.plans.typed_tables import typed_tables
from askledger.queries.snapshot import Snapshot
from askledger.schemas import LOG_DATE_COLUMN
from askledger.sources.tables import Table
from askledger.streaming.guardrail import COUNTS_TABLE, start_guardrail_counts
from askledger.streaming.latency import read_trace_latency, start_trace_latency
from askledger.streaming.replay import replay_logs
from askledger.streaming.typed_tables import start_typed_tables
from askledger.streaming.usage import USAGE_TABLE, start_daily_usage


def daily_usage_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the archive and return query, turn and user counts per day and app."""
    snapshot = Snapshot(spark, data_dir)
    output_path = snapshot.new_path("daily_usage")
    replay_logs(
        snapshot.read("log_archive"),
        lambda stream, checkpoint: start_daily_usage(stream, output_path, checkpoint),
    )
    return Table(spark, output_path, USAGE_TABLE).read().drop("batch_id")


def guardrail_counts_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the live logs and count matches, block verdicts and injection attempts per hour."""
    snapshot = Snapshot(spark, data_dir)
    output_path = snapshot.new_path("guardrail_counts")
    replay_logs(
        snapshot.read("live_logs"),
        lambda stream, checkpoint: start_guardrail_counts(
            stream, output_path, checkpoint
        ),
    )
    return Table(spark, output_path, COUNTS_TABLE).read().drop(LOG_DATE_COLUMN)


def trace_latency_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the live logs and return the latency of each complete turn."""
    snapshot = Snapshot(spark, data_dir)
    output_path = snapshot.new_path("trace_latency")
    replay_logs(
        snapshot.read("live_logs"),
        lambda stream, checkpoint: start_trace_latency(stream, output_path, checkpoint),
    )
    return read_trace_latency(spark, output_path)


def typed_tables_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the archive into the typed activity and inspection tables and return their union."""
    snapshot = Snapshot(spark, data_dir)
    output_path = snapshot.new_path("typed_tables")
    replay_logs(
        snapshot.read("log_archive"),
        lambda stream, checkpoint: start_typed_tables(stream, output_path, checkpoint),
    )
    columns_by_table = {
        "activity": FLAT_ACTIVITY_COLUMNS,
        "inspections": FLAT_INSPECTION_COLUMNS,
    }
    return union_by_name(
        table.read().select(F.lit(name).alias("table_name"), *columns_by_table[name])
        for name, table in typed_tables(spark, output_path).items()
    )
