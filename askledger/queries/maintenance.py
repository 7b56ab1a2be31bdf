"""Archive adoption, compaction, retention, purge and erasure jobs, run on scratch copies."""

import logging
from collections.abc import Collection
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from askledger.functions.ratios import total
from askledger.functions.times import HOUR, floor_to, utc_day
from askledger.operators.reshaping import union_by_name
from askledger.plans.archiving import archive_logs
from askledger.plans.erasure import erase_users
from askledger.plans.maintenance import (
    TARGET_FILE_BYTES,
    adopt_archive,
    compact_archive,
    expire_archive,
    read_long_term_metrics,
    purge_self_traffic,
)
from askledger.queries.snapshot import Snapshot
from askledger.schemas import ENTRY_KEY_COLUMNS, LOG_DATE_COLUMN
from askledger.sources.layout import FILE_INDEX_COLUMN, FilePlan
from askledger.sources.logs import read_archive
from askledger.sources.scratch import materialize
from askledger.sources.tables import ARCHIVE_TABLE, Table

DEFAULT_RETENTION = timedelta(days=90)
DEFAULT_ERASED_USERS = (
    "vovoke.lemdalra0@corp.example",
    "Vovoke.lemdalra0@corp.example",
    "svc-batch@corp.example",
)

_log = logging.getLogger(__name__)


def archive_self_traffic_purge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Purge the system's own inspections and count the kept and removed rows per day and log."""
    return purge_self_traffic(spark, Snapshot(spark, data_dir).copy_archive())


def existing_archive_takeover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Adopt, merge into and purge a plain Parquet table, and return stats for each stage.

    The stats reflect what a plain Parquet reader sees after the stage.
    """
    snapshot = Snapshot(spark, data_dir)
    archive_path = snapshot.new_path("log_archive")
    entries = snapshot.read("log_archive")
    by_day = (
        FilePlan(entries)
        .arrange(entries)
        .drop(FILE_INDEX_COLUMN)
        .withColumnRenamed(LOG_DATE_COLUMN, "dt")
    )
    by_day.write.partitionBy("dt").parquet(archive_path)
    stages = {
        "adopted": lambda: adopt_archive(spark, archive_path),
        "merged": lambda: archive_logs(snapshot.read("live_logs"), archive_path),
        "purged": lambda: purge_self_traffic(spark, archive_path),
    }
    stage_stats = []
    for stage, run_stage in stages.items():
        run_stage()
        keys = (
            F.lit(stage).alias("stage"),
            utc_day("timestamp").alias("day"),
            "log_name",
        )
        aggs = (
            F.count("*").alias("row_count"),
            total(F.octet_length("json_payload")).alias("payload_bytes"),
            F.max("receive_timestamp").alias("last_received"),
        )
        stage_stats.append(
            materialize(spark.read.parquet(archive_path).groupBy(*keys).agg(*aggs))
        )
    return union_by_name(stage_stats)


def archive_compaction(
    spark: SparkSession, data_dir: str, target_bytes: int = TARGET_FILE_BYTES
) -> DataFrame:
    """Compact the archive's hourly files, log the file counts and return the compacted archive."""
    snapshot = Snapshot(spark, data_dir)
    archive_path = snapshot.new_path("log_archive")
    hour = F.unix_seconds(floor_to("receive_timestamp", HOUR))
    by_hour = (
        snapshot.read("log_archive")
        .withColumn(FILE_INDEX_COLUMN, hour)
        .hint("rebalance", FILE_INDEX_COLUMN)
    )
    Table(spark, archive_path, ARCHIVE_TABLE).append(by_hour, arranged=True)
    for result in compact_archive(spark, archive_path, target_bytes=target_bytes):
        _log.info(
            "%s: %d files became %d",
            result.day,
            result.files_before,
            result.files_after,
        )
    resource_labels = F.col("resource.labels").alias("resource_labels")
    metadata_columns = (
        "receive_timestamp",
        "severity",
        "trace",
        "labels",
        resource_labels,
    )
    return read_archive(spark, archive_path).select(
        *ENTRY_KEY_COLUMNS, *metadata_columns, "json_payload"
    )


def archive_retention(
    spark: SparkSession, data_dir: str, retention: timedelta = DEFAULT_RETENTION
) -> DataFrame:
    """Expire partitions past retention and return each day's metrics and remaining row count."""
    snapshot = Snapshot(spark, data_dir)
    archive_path = snapshot.copy_archive()
    metrics_path = snapshot.new_path("daily_figures")
    expire_archive(spark, archive_path, metrics_path, retention, snapshot.as_of)
    return read_long_term_metrics(spark, archive_path, metrics_path)


def user_erasure(
    spark: SparkSession, data_dir: str, users: Collection[str] = DEFAULT_ERASED_USERS
) -> DataFrame:
    """Erase `users` from the archive and label table, and count the kept and removed rows."""
    snapshot = Snapshot(spark, data_dir)
    return erase_users(spark, snapshot.copy_archive(), snapshot.copy_labels(), users)
