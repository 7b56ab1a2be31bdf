"""In-place archive maintenance: adoption of existing tables, purging, compaction and retention.

Each job holds the archive lock and rewrites only the affected partitions. An interrupted job
can be completed by rerunning it.
"""

import math
from dataclasses import dataclass
from datetime import UTC, date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from askledger.functions.ratios import total
from askledger.operators.families import is_self_traffic, with_day
from askledger.operators.headlines import (
    LOG_METRIC_COLUMNS,
    compute_daily_metrics,
    sum_by_day,
)
from askledger.operators.reshaping import union_by_name
from askledger.operators.typed_logs import TypedLogs
from askledger.periods import ALL_TIME, Period, as_utc
from askledger.schemas import DAILY_METRICS_SCHEMA, LOG_DATE_COLUMN
from askledger.sources.layout import FilePlan
from askledger.sources.logs import require_archive
from askledger.sources.merge import insert_missing
from askledger.sources.scratch import materialize
from askledger.sources.tables import Table, TableSpec
from askledger.vocabulary import DEFAULT_NAMING, LogNaming

TARGET_FILE_BYTES = 128 << 20
DAILY_METRICS_TABLE = TableSpec(DAILY_METRICS_SCHEMA, "day", monthly=True)

_SIZING_PASSES = 5


def adopt_archive(spark: SparkSession, archive_path: str) -> list[date]:
    """Validate an externally written table for use as the archive and return its partition dates.

    It must have the log columns and types, and be partitioned only by the UTC date of `timestamp`,
    under any column name. Nothing is written, either now or as metadata later.
    """
    archive = require_archive(spark, archive_path)
    archive.check_writable(archive.spec.schema)
    in_wrong_partition = ~F.col(LOG_DATE_COLUMN).eqNullSafe(archive.spec.partition())
    if not archive.read_all_columns().where(in_wrong_partition).isEmpty():
        raise ValueError(
            f"{archive_path} is not partitioned by the UTC day of its timestamps"
        )
    return archive.partitions()


def purge_self_traffic(
    spark: SparkSession, archive_path: str, naming: LogNaming = DEFAULT_NAMING
) -> DataFrame:
    """Delete archived inspections that were not triggered by a user.

    Returns the `kept` and `removed` row counts per day and log name.
    """
    archive = require_archive(spark, archive_path)
    should_purge = is_self_traffic(naming)
    with archive.locked():
        counts_before = count_rows_by_day(archive)
        if partitions := archive.partitions_of(archive.read().where(should_purge)):
            archive.replace(
                archive.read_all_columns(partitions).where(~should_purge), partitions
            )
        return diff_row_counts(counts_before, count_rows_by_day(archive))


def count_rows_by_day(table: Table) -> DataFrame:
    """Snapshot the table's row counts by day of `timestamp` and, if present, by log name."""
    df = with_day(table.read())
    return materialize(df.groupBy("day", *{"log_name"} & set(df.columns)).count())


def diff_row_counts(counts_before: DataFrame, counts_after: DataFrame) -> DataFrame:
    """Compute `kept` and `removed` row counts from two `count_rows_by_day` snapshots."""
    combined_df = union_by_name(
        [counts_before, counts_after.withColumnRenamed("count", "kept")]
    )
    return combined_df.groupBy(counts_before.drop("count").columns).agg(
        total("kept").alias("kept"), (total("count") - total("kept")).alias("removed")
    )


@dataclass(frozen=True)
class CompactedDay:
    day: date
    files_before: int
    files_after: int


def compact_archive(
    spark: SparkSession,
    archive_path: str,
    period: Period = ALL_TIME,
    target_bytes: int = TARGET_FILE_BYTES,
) -> list[CompactedDay]:
    """Compact the period's partitions into files of about `target_bytes` and report on all of them.

    Partitions with neither excess nor oversized files are not rewritten. Merged rows compress
    better, so a partition may need more than one pass to converge.
    """
    if target_bytes < 1:
        raise ValueError(f"the target file size must be positive, not {target_bytes}")
    archive = require_archive(spark, archive_path)
    with archive.locked():
        archive.check_writable(archive.spec.schema)
        initial_sizes = sizes_by_day = archive.file_sizes(period)
        for _ in range(_SIZING_PASSES):
            if not (
                target_file_counts := _plan_compaction(
                    archive, sizes_by_day, target_bytes
                )
            ):
                break
            df = archive.read_all_columns(target_file_counts)
            archive.replace(
                FilePlan(df, target_file_counts).arrange(df),
                target_file_counts,
                arranged=True,
            )
            sizes_by_day = archive.file_sizes(period)
    return [
        CompactedDay(day, len(sizes), len(sizes_by_day.get(day, ())))
        for day, sizes in initial_sizes.items()
    ]


def _plan_compaction(
    archive: Table, sizes_by_day: dict[date, list[int]], target_bytes: int
) -> dict[date, int]:
    files_needed = {
        day: math.ceil(sum(sizes) / target_bytes) for day, sizes in sizes_by_day.items()
    }
    target_file_counts = {
        day: files_needed[day]
        for day, sizes in sizes_by_day.items()
        if len(sizes) > files_needed[day] > 0
    }
    if oversized_days := [
        day for day, sizes in sizes_by_day.items() if 2 * len(sizes) < files_needed[day]
    ]:
        # A file with few rows is mostly footer metadata, so splitting it has no benefit.
        for day, row_count in (
            archive.read(oversized_days).groupBy(LOG_DATE_COLUMN).count().collect()
        ):
            if 2 * len(sizes_by_day[day]) < (
                capped_file_count := min(files_needed[day], row_count // 10)
            ):
                target_file_counts[day] = capped_file_count
    return target_file_counts


def expire_archive(
    spark: SparkSession,
    archive_path: str,
    metrics_path: str,
    retention: timedelta,
    as_of: datetime | None = None,
    naming: LogNaming = DEFAULT_NAMING,
) -> list[date]:
    """Delete the partitions for days that ended at least `retention` ago and return their dates.

    Their anonymous metrics are first inserted into `DAILY_METRICS_TABLE`. Saved metrics are
    immutable, so late-arriving rows for an expired day are deleted without being counted.
    """
    if retention < timedelta(0):
        raise ValueError(f"the retention cannot be negative: {retention}")
    archive = require_archive(spark, archive_path)
    cutoff_date = (as_utc(as_of or datetime.now(UTC)) - retention).date()
    with archive.locked():
        archive.check_writable(archive.spec.schema)
        expired_df = archive.read(
            [day for day in archive.partitions() if day < cutoff_date]
        )
        if expired_days := sorted(archive.partitions_of(expired_df)):
            daily_dfs = [
                compute_daily_metrics(TypedLogs(expired_df, naming)),
                with_day(expired_df).select("day").distinct(),
            ]
            metrics_table = Table(spark, metrics_path, DAILY_METRICS_TABLE)
            insert_missing(
                metrics_table, sum_by_day(daily_dfs, LOG_METRIC_COLUMNS), ["day"]
            )
            archive.replace(archive.read([]), expired_days, arranged=True)
    return expired_days


def read_long_term_metrics(
    spark: SparkSession,
    archive_path: str,
    metrics_path: str,
    naming: LogNaming = DEFAULT_NAMING,
) -> DataFrame:
    """Return daily metrics and `rows_left`: saved metrics if `expired`, otherwise recomputed."""
    entries = require_archive(spark, archive_path).read()
    saved_metrics = Table(spark, metrics_path, DAILY_METRICS_TABLE).read()
    daily_dfs = [
        saved_metrics.withColumn("expired", F.lit(1)),
        compute_daily_metrics(TypedLogs(entries, naming)).join(
            saved_metrics, "day", "left_anti"
        ),
        with_day(entries).groupBy("day").agg(F.count("*").alias("rows_left")),
    ]
    daily_totals = sum_by_day(daily_dfs, ["expired", "rows_left", *LOG_METRIC_COLUMNS])
    return daily_totals.withColumn("expired", F.col("expired") > 0)
