"""Log table ingestion and maintenance jobs, run on scratch copies."""

from collections.abc import Sequence
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from askledger.operators.reshaping import union_by_name
from askledger.periods import as_utc
from askledger.plans.archiving import archive_logs
from askledger.queries.snapshot import Snapshot
from askledger.schemas import ENTRY_KEY_COLUMNS
from askledger.sources.logs import read_archive
from askledger.streaming.archiving import start_archiving
from askledger.streaming.ingest import build_ingest_report, start_file_ingest
from askledger.streaming.replay import (
    extract_original_file_name,
    replay_logs,
    write_line_files,
)

_ENTRY_COLUMNS = (
    *ENTRY_KEY_COLUMNS,
    "receive_timestamp",
    "severity",
    "trace",
    "labels",
    "json_payload",
)

# An hourly schedule with two outages of more than a week each.
DEFAULT_RUN_TIMES = (
    datetime(2024, 4, 5, 10, tzinfo=UTC),
    datetime(2024, 4, 5, 11, tzinfo=UTC),
    datetime(2024, 4, 16, 7, tzinfo=UTC),
    datetime(2024, 4, 16, 8, tzinfo=UTC),
    datetime(2024, 5, 1, 6, tzinfo=UTC),
)


def archive_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill a new archive from the live logs and return its rows."""
    snapshot = Snapshot(spark, data_dir)
    archived = archive_logs(
        snapshot.read("live_logs"), snapshot.new_path("log_archive")
    )
    return archived.select(*_ENTRY_COLUMNS)


def archive_incremental_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run one incremental merge and return the archive with new rows flagged as `inserted`."""
    snapshot = Snapshot(spark, data_dir)
    archive_path = snapshot.copy_archive()
    existing = read_archive(spark, archive_path).withColumn("inserted", F.lit(False))
    inserted = archive_logs(snapshot.read("live_logs"), archive_path).withColumn(
        "inserted", F.lit(True)
    )
    return existing.unionByName(inserted).select(*_ENTRY_COLUMNS, "inserted")


def archive_scheduled_runs(
    spark: SparkSession,
    data_dir: str,
    run_times: Sequence[datetime] = DEFAULT_RUN_TIMES,
) -> DataFrame:
    """Return the rows each scheduled run inserts, given only the logs received by its run time."""
    snapshot = Snapshot(spark, data_dir)
    live_logs = snapshot.read("live_logs")
    archive_path = snapshot.copy_archive()
    inserted = union_by_name(
        archive_logs(live_logs, archive_path, run_time=run_time).withColumn(
            "run_time", F.lit(run_time)
        )
        for run_time in map(as_utc, run_times)
    )
    return inserted.select(
        *ENTRY_KEY_COLUMNS, "run_time", "receive_timestamp", "severity", "trace"
    )


def archive_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the live logs, including late arrivals, into the archive and return its rows."""
    snapshot = Snapshot(spark, data_dir)
    archive_path = snapshot.copy_archive()
    replay_logs(
        snapshot.read("live_logs"),
        lambda stream, checkpoint: start_archiving(stream, archive_path, checkpoint),
    )
    return read_archive(spark, archive_path).select(*_ENTRY_COLUMNS)


def log_files_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the exported log files and report the outcome for each line."""
    snapshot = Snapshot(spark, data_dir)
    work_dir = snapshot.new_path("ingest")
    input_path, entries_path, quarantine_path = (
        f"{work_dir}/{name}" for name in ("files", "entries", "quarantine")
    )
    write_line_files(snapshot.read("log_file_lines"), input_path)
    start_file_ingest(
        spark, input_path, entries_path, quarantine_path, f"{work_dir}/checkpoint"
    ).awaitTermination()
    report = build_ingest_report(spark, entries_path, quarantine_path)
    return report.withColumn(
        "file_name", extract_original_file_name(F.col("file_name"))
    )
